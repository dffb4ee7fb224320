-- Fresh crawl of 'bank' against the current stored crawler items, per natural key.
WITH listed AS (
  SELECT t.table_id, t.catalog, t.namespace, t.table_name
  FROM catalog_tables t
  WHERE t.catalog = 'bank' AND NOT t.is_temporary
    AND EXISTS (SELECT 1 FROM catalog_namespaces n
                WHERE n.catalog = t.catalog AND n.namespace = t.namespace AND n.parent IS NULL)
), r AS (
  SELECT *, regexp_replace(col_name, '^[\x{09}-\x{0D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{09}-\x{0D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS tname FROM describe_rows
), b AS (
  SELECT table_id,
         min(row_no) FILTER (WHERE tname = '' OR starts_with(tname, '#')) AS stop,
         min(row_no) FILTER (WHERE col_name = '# Detailed Table Information') AS det
  FROM r GROUP BY table_id
), c AS (
  SELECT r.table_id, arg_min_null(r.data_type, r.row_no) AS comment
  FROM r JOIN b USING (table_id)
  WHERE r.col_name = 'Comment' AND r.row_no > b.det
  GROUP BY r.table_id
), scope AS (
  SELECT l.*, b.stop FROM listed l JOIN b USING (table_id)
), titems AS (
  SELECT s.table_id, 0 AS ordinal, 'table' AS obj_type, s.catalog, s.namespace, s.table_name,
         NULL::VARCHAR AS column_name, NULL::VARCHAR AS data_type,
         s.namespace || '.' || s.table_name || ': ' || c.comment AS description,
         'describe_extended' AS source_ref
  FROM scope s JOIN c USING (table_id)
  WHERE c.comment IS NOT NULL AND c.comment <> ''
), schema_rows AS (
  SELECT r.*, row_number() OVER (PARTITION BY r.table_id ORDER BY r.row_no) AS pos
  FROM r JOIN scope s USING (table_id)
  WHERE s.stop IS NULL OR r.row_no < s.stop
), citems AS (
  SELECT x.table_id, x.pos::INTEGER AS ordinal, 'column' AS obj_type, s.catalog, s.namespace, s.table_name,
         x.name AS column_name, x.dtype AS data_type,
         CASE WHEN x.cmt <> '' THEN x.cmt ELSE x.name || ' sütunu, tipi: ' || x.dtype END AS description,
         'describe' AS source_ref
  FROM (SELECT table_id, pos,
               regexp_replace(coalesce(col_name, ''), '^[\x{09}-\x{0D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{09}-\x{0D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS name,
               regexp_replace(coalesce(data_type, ''), '^[\x{09}-\x{0D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{09}-\x{0D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS dtype,
               regexp_replace(coalesce(comment, ''), '^[\x{09}-\x{0D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{09}-\x{0D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS cmt
        FROM schema_rows) x
  JOIN scope s USING (table_id)
  WHERE x.name <> ''
), items AS (
  SELECT * FROM titems UNION ALL SELECT * FROM citems
)
, stored AS (
  SELECT catalog, namespace, table_name, obj_type, column_name,
         max(text_id) AS text_id, arg_max_null(description, text_id) AS description, arg_max_null(data_type, text_id) AS data_type
  FROM item_texts
  WHERE catalog = 'bank' AND obj_type IN ('table', 'column') AND source_ref IN ('describe', 'describe_extended')
  GROUP BY catalog, namespace, table_name, obj_type, column_name
), diff AS (
  SELECT coalesce(f.catalog, s.catalog) AS catalog, coalesce(f.namespace, s.namespace) AS namespace,
         coalesce(f.table_name, s.table_name) AS table_name, coalesce(f.obj_type, s.obj_type) AS obj_type,
         coalesce(f.column_name, s.column_name) AS column_name, f.ordinal,
         CASE WHEN s.text_id IS NULL THEN 'added' WHEN f.ordinal IS NULL THEN 'removed'
              WHEN f.description IS DISTINCT FROM s.description OR f.data_type IS DISTINCT FROM s.data_type THEN 'changed'
         END AS change,
         s.text_id
  FROM items f FULL OUTER JOIN stored s
    ON f.catalog IS NOT DISTINCT FROM s.catalog AND f.namespace IS NOT DISTINCT FROM s.namespace
   AND f.table_name IS NOT DISTINCT FROM s.table_name AND f.obj_type IS NOT DISTINCT FROM s.obj_type
   AND f.column_name IS NOT DISTINCT FROM s.column_name
)
SELECT catalog, namespace, table_name, obj_type, column_name, change, text_id FROM diff WHERE change IS NOT NULL
