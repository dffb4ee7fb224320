-- Per dropped table: stale texts and their vector rows.
WITH s AS (
  SELECT t.text_id, t.catalog, t.namespace, t.table_name
  FROM item_texts t
  WHERE t.source_ref IN ('describe', 'describe_extended')
    AND t.catalog IS NOT NULL AND t.namespace IS NOT NULL AND t.table_name IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM catalog_tables c WHERE NOT c.is_temporary AND c.catalog = t.catalog
                    AND c.namespace = t.namespace AND c.table_name = t.table_name)
)
SELECT catalog, namespace, table_name, count(*) AS texts_deleted,
       sum((SELECT count(*) FROM item_vectors v WHERE v.text_id = s.text_id))::BIGINT AS vectors_deleted
FROM s GROUP BY catalog, namespace, table_name
