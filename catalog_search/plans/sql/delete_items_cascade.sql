-- Texts of bank.gold.customer_360_wide and how many vector rows go with each.
SELECT t.text_id, (SELECT count(*) FROM item_vectors v WHERE v.text_id = t.text_id) AS vectors_deleted
FROM item_texts t
WHERE t.catalog = 'bank' AND t.namespace = 'gold' AND t.table_name = 'customer_360_wide'
