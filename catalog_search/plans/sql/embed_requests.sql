-- Vectors of accepted items, and whether the store has their description already.
WITH el AS (
  SELECT payload_id, unnest(range(1, json_array_length(body, '$.items')::BIGINT + 1))::INTEGER AS item_no,
         unnest(from_json(json_extract(body, '$.items'), '["JSON"]')) AS e
  FROM (SELECT payload_id, CASE WHEN json_valid(body) THEN body::JSON END AS body FROM ingest_payloads)
  WHERE json_type(body) = 'OBJECT' AND json_type(body, '$.items') = 'ARRAY'
), checked AS (
  SELECT payload_id, item_no, e->>'$.description' AS description,
         coalesce(json_type(e) = 'OBJECT' AND json_type(e, '$.obj_type') = 'VARCHAR' AND json_type(e, '$.description') = 'VARCHAR'
                  AND len(list_filter(['catalog', 'namespace', 'table_name', 'column_name', 'data_type', 'source_ref'],
                                      lambda f: coalesce(json_type(json_extract(e, '$.' || f)), 'NULL') NOT IN ('VARCHAR', 'NULL'))) = 0,
                  false) AS good
  FROM el
), items AS (
  SELECT * FROM checked WHERE payload_id NOT IN (SELECT payload_id FROM checked WHERE NOT good)
), b AS (
  SELECT *, list_transform(regexp_extract_all(lower(replace(description, 'İ', 'i' || chr(775))), '[\p{L}\p{N}]+'),
                           lambda w: (('0x' || substr(md5(w), 1, 8))::BIGINT % 64)::INTEGER) AS bs
  FROM items
), c AS (
  SELECT *, list_transform(range(64), lambda i: len(list_filter(bs, lambda x: x = i))::DOUBLE) AS cnt FROM b
), n AS (
  SELECT *, sqrt(list_sum(list_transform(cnt, lambda x: x * x))) AS nrm FROM c
)
SELECT payload_id, item_no, 'hashed-tokens-64' AS model, 64 AS dims,
       list_transform(cnt, lambda x: (CASE WHEN nrm > 0 THEN x / nrm ELSE 0.0 END)::FLOAT) AS embedding,
       description IN (SELECT coalesce(description, '') FROM item_texts) AS reused
FROM n
