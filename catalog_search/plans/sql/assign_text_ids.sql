-- Keys for items of accepted payloads, after the largest stored key.
WITH p AS (
  SELECT payload_id, body, json_valid(body) AS valid FROM ingest_payloads
), o AS (
  SELECT payload_id, body::JSON AS j FROM p
  WHERE valid AND json_type(body::JSON) = 'OBJECT' AND json_type(body::JSON, '$.items') = 'ARRAY'
), el AS (
  SELECT payload_id, unnest(range(1, json_array_length(j, '$.items')::BIGINT + 1)) AS item_no,
         unnest(from_json(json_extract(j, '$.items'), '["JSON"]')) AS e
  FROM o
), f AS (
  SELECT payload_id, item_no::INTEGER AS item_no, e, json_type(e) = 'OBJECT' AS is_obj,
         json_type(e, '$.obj_type') AS t_obj_type, json_type(e, '$.catalog') AS t_catalog,
         json_type(e, '$.namespace') AS t_namespace, json_type(e, '$.table_name') AS t_table_name,
         json_type(e, '$.column_name') AS t_column_name, json_type(e, '$.data_type') AS t_data_type,
         json_type(e, '$.description') AS t_description, json_type(e, '$.source_ref') AS t_source_ref
  FROM el
), v AS (
  SELECT *,
    CASE WHEN NOT is_obj OR t_obj_type IS NULL OR t_obj_type = 'NULL' THEN 'missing_obj_type'
         WHEN t_description IS NULL OR t_description = 'NULL' THEN 'missing_description'
         WHEN (t_obj_type NOT IN ('VARCHAR', 'NULL'))
           OR (coalesce(t_catalog, 'NULL') NOT IN ('VARCHAR', 'NULL'))
           OR (coalesce(t_namespace, 'NULL') NOT IN ('VARCHAR', 'NULL'))
           OR (coalesce(t_table_name, 'NULL') NOT IN ('VARCHAR', 'NULL'))
           OR (coalesce(t_column_name, 'NULL') NOT IN ('VARCHAR', 'NULL'))
           OR (coalesce(t_data_type, 'NULL') NOT IN ('VARCHAR', 'NULL'))
           OR (t_description NOT IN ('VARCHAR', 'NULL'))
           OR (coalesce(t_source_ref, 'NULL') NOT IN ('VARCHAR', 'NULL')) THEN 'not_a_string'
    END AS reason
  FROM f
), status AS (
  SELECT p.payload_id,
         CASE WHEN NOT p.valid THEN 'malformed_json'
              WHEN json_type(p.body::JSON) <> 'OBJECT' OR coalesce(json_type(p.body::JSON, '$.items'), '') <> 'ARRAY' THEN 'no_items_list'
              WHEN EXISTS (SELECT 1 FROM v WHERE v.payload_id = p.payload_id AND v.reason IS NOT NULL) THEN 'bad_item'
         END AS reason,
         CASE WHEN p.valid AND json_type(p.body::JSON) = 'OBJECT' AND json_type(p.body::JSON, '$.items') = 'ARRAY'
              THEN json_array_length(p.body::JSON, '$.items')::INTEGER END AS n
  FROM p
), items AS (
  SELECT payload_id, item_no,
    CASE WHEN t_obj_type = 'VARCHAR' THEN e->>'$.obj_type' WHEN coalesce(t_obj_type, 'NULL') = 'NULL' THEN NULL ELSE json_extract(e, '$.obj_type')::VARCHAR END AS obj_type,
    CASE WHEN t_catalog = 'VARCHAR' THEN e->>'$.catalog' WHEN coalesce(t_catalog, 'NULL') = 'NULL' THEN NULL ELSE json_extract(e, '$.catalog')::VARCHAR END AS catalog,
    CASE WHEN t_namespace = 'VARCHAR' THEN e->>'$.namespace' WHEN coalesce(t_namespace, 'NULL') = 'NULL' THEN NULL ELSE json_extract(e, '$.namespace')::VARCHAR END AS namespace,
    CASE WHEN t_table_name = 'VARCHAR' THEN e->>'$.table_name' WHEN coalesce(t_table_name, 'NULL') = 'NULL' THEN NULL ELSE json_extract(e, '$.table_name')::VARCHAR END AS table_name,
    CASE WHEN t_column_name = 'VARCHAR' THEN e->>'$.column_name' WHEN coalesce(t_column_name, 'NULL') = 'NULL' THEN NULL ELSE json_extract(e, '$.column_name')::VARCHAR END AS column_name,
    CASE WHEN t_data_type = 'VARCHAR' THEN e->>'$.data_type' WHEN coalesce(t_data_type, 'NULL') = 'NULL' THEN NULL ELSE json_extract(e, '$.data_type')::VARCHAR END AS data_type,
    CASE WHEN t_description = 'VARCHAR' THEN e->>'$.description' WHEN coalesce(t_description, 'NULL') = 'NULL' THEN NULL ELSE json_extract(e, '$.description')::VARCHAR END AS description,
    CASE WHEN t_source_ref = 'VARCHAR' THEN e->>'$.source_ref' WHEN coalesce(t_source_ref, 'NULL') = 'NULL' THEN NULL ELSE json_extract(e, '$.source_ref')::VARCHAR END AS source_ref
  FROM f WHERE is_obj
), accepted AS (
  SELECT i.*, (SELECT coalesce(max(text_id), 0) FROM item_texts)
              + row_number() OVER (ORDER BY i.payload_id, i.item_no) AS text_id
  FROM items i JOIN status s USING (payload_id) WHERE s.reason IS NULL
)
SELECT payload_id, item_no, text_id FROM accepted
