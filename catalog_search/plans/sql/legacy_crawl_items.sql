-- Items as the first crawler made them, quirks included.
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
         min(row_no) FILTER (WHERE col_name IN ('# Metadata Columns', '# Detailed Table Information')) AS stop,
         arg_max_null(CASE WHEN data_type <> '' THEN data_type ELSE comment END, row_no)
           FILTER (WHERE contains(col_name, 'Comment')) AS cmt
  FROM r GROUP BY table_id
), scope AS (
  SELECT l.*, b.stop, b.cmt FROM listed l JOIN b USING (table_id)
), kept AS (
  SELECT r.table_id, r.row_no,
         row_number() OVER (PARTITION BY r.table_id ORDER BY r.row_no) AS pos,
         regexp_replace(coalesce(r.col_name, ''), '^[\x{09}-\x{0D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{09}-\x{0D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS name,
         regexp_replace(coalesce(r.data_type, ''), '^[\x{09}-\x{0D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{09}-\x{0D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS dtype,
         regexp_replace(coalesce(r.comment, ''), '^[\x{09}-\x{0D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{09}-\x{0D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS cmt
  FROM r JOIN scope s USING (table_id)
  WHERE (s.stop IS NULL OR r.row_no < s.stop) AND NOT (r.tname = '' OR starts_with(r.tname, '#'))
)
SELECT s.table_id, 0 AS ordinal, 'table' AS obj_type, s.catalog, s.namespace, s.table_name,
       NULL::VARCHAR AS column_name, NULL::VARCHAR AS data_type,
       s.namespace || '.' || s.table_name || ': ' || s.cmt AS description, 'describe_extended' AS source_ref
FROM scope s WHERE s.cmt IS NOT NULL AND s.cmt <> ''
UNION ALL
SELECT k.table_id, k.pos::INTEGER, 'column', s.catalog, s.namespace, s.table_name, k.name, k.dtype,
       CASE WHEN k.cmt <> '' THEN k.cmt ELSE k.name || ' sütunu, tipi: ' || k.dtype END, 'describe'
FROM kept k JOIN scope s USING (table_id)
