-- Non-temporary tables of the top-level namespaces of 'bank'.
SELECT t.table_id, t.catalog, t.namespace, t.table_name
FROM catalog_tables t
WHERE t.catalog = 'bank' AND NOT t.is_temporary
  AND EXISTS (SELECT 1 FROM catalog_namespaces n
              WHERE n.catalog = t.catalog AND n.namespace = t.namespace AND n.parent IS NULL)
