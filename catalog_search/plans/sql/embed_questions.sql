-- Questions embedded with hashed token counts (md5 buckets mod 64), normalised; 'İ' lower-cases to 'i' + U+0307 as in Unicode full case mapping.
WITH t AS (
  SELECT ask_id,
         regexp_extract_all(lower(replace(coalesce(question, ''), 'İ', 'i' || chr(775))), '[\p{L}\p{N}]+') AS toks
  FROM (SELECT DISTINCT ON (ask_id) ask_id, question FROM asks)
), b AS (
  SELECT ask_id, list_transform(toks, lambda w: (('0x' || substr(md5(w), 1, 8))::BIGINT % 64)::INTEGER) AS bs FROM t
), c AS (
  SELECT ask_id, list_transform(range(64), lambda i: len(list_filter(bs, lambda x: x = i))::DOUBLE) AS cnt FROM b
), n AS (
  SELECT ask_id, cnt, sqrt(list_sum(list_transform(cnt, lambda x: x * x))) AS nrm FROM c
)
SELECT ask_id, 'hashed-tokens-64' AS model, 64 AS dims,
       list_transform(cnt, lambda x: (CASE WHEN nrm > 0 THEN x / nrm ELSE 0.0 END)::FLOAT) AS embedding
FROM n
