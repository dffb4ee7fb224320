-- Groups of identical items (null equal to null).
SELECT min(text_id) AS keep_text_id, count(*) AS n_copies
FROM item_texts
GROUP BY obj_type, catalog, namespace, table_name, column_name, data_type, description, source_ref
HAVING count(*) > 1
