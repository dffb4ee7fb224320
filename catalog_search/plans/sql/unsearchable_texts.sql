-- Texts without a usable 'vecmodel-m64' vector.
WITH v AS (
  SELECT text_id, count(*) AS n,
         bool_or(coalesce(model = 'vecmodel-m64', false)) AS has_model,
         bool_or(coalesce(model = 'vecmodel-m64' AND embedding IS NOT NULL AND len(embedding) = dims
                 AND len(list_filter(embedding::DOUBLE[], lambda x: x IS NULL OR isnan(x) OR isinf(x))) = 0, false)) AS usable
  FROM item_vectors GROUP BY text_id
)
SELECT t.text_id,
       CASE WHEN v.n IS NULL THEN 'no_vector' WHEN NOT v.has_model THEN 'other_model' ELSE 'invalid_vector' END AS reason
FROM item_texts t LEFT JOIN v USING (text_id)
WHERE v.n IS NULL OR NOT v.usable
