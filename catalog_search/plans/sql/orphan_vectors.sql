-- Vector keys without a text.
SELECT text_id, count(*) AS n_rows FROM item_vectors
WHERE text_id NOT IN (SELECT text_id FROM item_texts) GROUP BY text_id
