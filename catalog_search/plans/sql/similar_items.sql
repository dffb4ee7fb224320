-- The 12 nearest other texts of each searchable 'vecmodel-m64' text.
WITH p AS (
  SELECT DISTINCT text_id, embedding::DOUBLE[] AS e FROM item_vectors
  WHERE model = 'vecmodel-m64' AND embedding IS NOT NULL AND len(embedding) = dims
    AND len(list_filter(embedding::DOUBLE[], lambda x: x IS NULL OR isnan(x) OR isinf(x))) = 0
    AND text_id IN (SELECT text_id FROM item_texts)
), d AS (
  SELECT a.text_id, b.text_id AS neighbor_id,
         min(sqrt(list_sum(list_transform(list_zip(a.e, b.e), lambda x: (x[1] - x[2]) * (x[1] - x[2]))))) AS distance
  FROM p a JOIN p b ON a.text_id <> b.text_id AND len(a.e) = len(b.e)
  GROUP BY a.text_id, b.text_id
)
SELECT text_id, rank::INTEGER AS rank, neighbor_id, distance FROM (
  SELECT *, row_number() OVER (PARTITION BY text_id ORDER BY distance, neighbor_id) AS rank FROM d
) WHERE rank <= 12
