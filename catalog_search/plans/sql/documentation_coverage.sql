-- Named and commented schema columns, and table comment presence, per described table.
WITH r AS (
  SELECT *, regexp_replace(col_name, '^[\x{09}-\x{0D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{09}-\x{0D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS tname, regexp_replace(coalesce(comment, ''), '^[\x{09}-\x{0D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{09}-\x{0D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS tcomment FROM describe_rows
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
), n AS (
  SELECT r.table_id,
         count(*) FILTER (WHERE (b.stop IS NULL OR r.row_no < b.stop) AND r.tname <> '')::INTEGER AS n_columns,
         count(*) FILTER (WHERE (b.stop IS NULL OR r.row_no < b.stop) AND r.tname <> '' AND r.tcomment <> '')::INTEGER AS n_commented
  FROM r JOIN b USING (table_id) GROUP BY r.table_id
)
SELECT t.table_id, t.catalog, t.namespace, t.table_name, n.n_columns, n.n_commented,
       coalesce(regexp_replace(c.comment, '^[\x{09}-\x{0D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{09}-\x{0D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') <> '', false) AS has_table_comment
FROM catalog_tables t JOIN n USING (table_id) LEFT JOIN c USING (table_id)
WHERE NOT t.is_temporary
