-- The one-line context entry of each stored item.
SELECT text_id, '- ' || CASE WHEN obj_type = 'table' THEN 'TABLE' ELSE 'COLUMN' END || ': ' || concat_ws('.', coalesce(catalog, 'None'), coalesce(namespace, 'None'), coalesce(table_name, 'None')) || CASE WHEN obj_type = 'table' THEN '' ELSE '.' || coalesce(column_name, 'None') END || CASE WHEN data_type IS NOT NULL AND data_type <> '' THEN ' (' || data_type || ')' ELSE '' END || ' — ' || coalesce(description, 'None') AS line FROM item_texts
