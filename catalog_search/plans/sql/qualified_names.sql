-- Dotted name of each stored item; null parts print as 'None'.
SELECT text_id, concat_ws('.', coalesce(catalog, 'None'), coalesce(namespace, 'None'), coalesce(table_name, 'None')) || CASE WHEN obj_type = 'table' THEN '' ELSE '.' || coalesce(column_name, 'None') END AS qualified_name FROM item_texts
