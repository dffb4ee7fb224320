-- Euclidean top-k per answerable question.
WITH q AS (
  SELECT ask_id, coalesce(top_k, 12) AS k, model, embedding::DOUBLE[] AS e
  FROM (SELECT DISTINCT ON (ask_id) * FROM asks)
  WHERE coalesce(top_k, 0) >= 0 AND question IS NOT NULL AND embedding IS NOT NULL AND model IS NOT NULL
), c AS (
  SELECT DISTINCT text_id, model, embedding::DOUBLE[] AS e FROM item_vectors
  WHERE model IS NOT NULL AND embedding IS NOT NULL
    AND len(list_filter(embedding::DOUBLE[], lambda x: x IS NULL OR isnan(x) OR isinf(x))) = 0
    AND text_id IN (SELECT text_id FROM item_texts)
), d AS (
  SELECT q.ask_id, q.k, c.text_id, min(sqrt(list_sum(list_transform(list_zip(q.e, c.e), lambda p: (p[1] - p[2]) * (p[1] - p[2]))))) AS distance
  FROM q JOIN c ON c.model = q.model AND len(c.e) = len(q.e)
  WHERE true
  GROUP BY q.ask_id, q.k, c.text_id
), r AS (
  SELECT ask_id, text_id, distance, row_number() OVER (PARTITION BY ask_id ORDER BY distance, text_id) AS rank, k
  FROM d
)
SELECT ask_id, rank::INTEGER AS rank, text_id, distance FROM r WHERE rank <= k
