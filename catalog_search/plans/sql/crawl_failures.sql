-- Listed tables of 'bank' without description rows.
SELECT t.table_id, t.catalog, t.namespace, t.table_name,
       'cannot describe ' || t.catalog || '.' || t.namespace || '.' || t.table_name || ': no description rows' AS error
FROM catalog_tables t
WHERE t.catalog = 'bank' AND NOT t.is_temporary
  AND EXISTS (SELECT 1 FROM catalog_namespaces n
              WHERE n.catalog = t.catalog AND n.namespace = t.namespace AND n.parent IS NULL)
  AND NOT EXISTS (SELECT 1 FROM describe_rows d WHERE d.table_id = t.table_id)
