-- Schema rows (before the first blank or '#' row), numbered by position.
WITH r AS (
  SELECT *, regexp_replace(col_name, '^[\x{09}-\x{0D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{09}-\x{0D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS tname FROM describe_rows
), b AS (
  SELECT table_id, min(row_no) FILTER (WHERE tname = '' OR starts_with(tname, '#')) AS stop
  FROM r GROUP BY table_id
)
SELECT r.table_id,
       row_number() OVER (PARTITION BY r.table_id ORDER BY r.row_no)::INTEGER AS ordinal,
       r.col_name AS column_name, r.data_type, r.comment
FROM r JOIN b USING (table_id)
WHERE b.stop IS NULL OR r.row_no < b.stop
