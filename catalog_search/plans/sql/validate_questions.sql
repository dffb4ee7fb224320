-- Effective result count and status per ask.
SELECT ask_id, coalesce(top_k, 12)::INTEGER AS effective_top_k,
       CASE WHEN top_k < 0 THEN 'negative_top_k' WHEN question IS NULL THEN 'no_question'
            WHEN embedding IS NULL OR model IS NULL THEN 'no_embedding' ELSE 'ok' END AS status
FROM (SELECT DISTINCT ON (ask_id) * FROM asks)
