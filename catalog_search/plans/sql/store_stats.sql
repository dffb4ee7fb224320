-- Per exact obj_type: texts, texts with any vector row, distinct descriptions.
SELECT obj_type, count(*) AS n_texts,
       count(*) FILTER (WHERE text_id IN (SELECT text_id FROM item_vectors)) AS n_with_vector,
       count(DISTINCT description) AS n_descriptions
FROM item_texts GROUP BY obj_type
