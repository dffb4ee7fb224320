-- Every (text_id, violation) of the vector table's constraints.
WITH v AS (SELECT *, embedding::DOUBLE[] AS e FROM item_vectors)
SELECT DISTINCT text_id, violation FROM (
  SELECT text_id, 'duplicate_key' AS violation FROM v GROUP BY text_id HAVING count(*) > 1
  UNION ALL SELECT text_id, 'null_model' FROM v WHERE model IS NULL
  UNION ALL SELECT text_id, 'null_embedding' FROM v WHERE embedding IS NULL
  UNION ALL SELECT text_id, 'wrong_length' FROM v WHERE embedding IS NOT NULL AND len(embedding) <> dims
  UNION ALL SELECT text_id, 'not_finite' FROM v
    WHERE embedding IS NOT NULL AND len(list_filter(e, lambda x: x IS NULL OR isnan(x) OR isinf(x))) > 0
  UNION ALL SELECT text_id, 'orphan' FROM v WHERE text_id NOT IN (SELECT text_id FROM item_texts)
)
