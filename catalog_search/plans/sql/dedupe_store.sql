-- The kept text of every group of identical items and how many copies go.
SELECT min(text_id) AS text_id, count(*) - 1 AS n_removed
FROM item_texts
GROUP BY obj_type, catalog, namespace, table_name, column_name, data_type, description, source_ref
