-- The answer row of the smallest answerable ask_id.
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

, h AS (
  SELECT r.ask_id, r.rank, t.*,
         row_number() OVER (PARTITION BY r.ask_id ORDER BY CASE WHEN t.obj_type = 'table' THEN 0 ELSE 1 END, r.rank) AS position
  FROM r JOIN item_texts t USING (text_id) WHERE r.rank <= r.k
), ctx AS (
  SELECT ask_id, string_agg('- ' || CASE WHEN obj_type = 'table' THEN 'TABLE' ELSE 'COLUMN' END || ': ' || concat_ws('.', coalesce(catalog, 'None'), coalesce(namespace, 'None'), coalesce(table_name, 'None')) || CASE WHEN obj_type = 'table' THEN '' ELSE '.' || coalesce(column_name, 'None') END || CASE WHEN data_type IS NOT NULL AND data_type <> '' THEN ' (' || data_type || ')' ELSE '' END || ' — ' || coalesce(description, 'None'), chr(10) ORDER BY position) AS context, count(*)::INTEGER AS n_refs,
         list({'obj_type': obj_type, 'catalog': catalog, 'namespace': namespace, 'table_name': table_name,
               'column_name': column_name, 'data_type': data_type, 'description': description} ORDER BY position) AS refs
  FROM h GROUP BY ask_id
), st AS (
  SELECT ask_id, question,
         CASE WHEN top_k < 0 THEN 'negative_top_k' WHEN question IS NULL THEN 'no_question'
              WHEN embedding IS NULL OR model IS NULL THEN 'no_embedding' ELSE 'ok' END AS status
  FROM (SELECT DISTINCT ON (ask_id) * FROM asks)
), full_ctx AS (
  SELECT st.ask_id, st.question, st.status, coalesce(ctx.context, '') AS context, coalesce(ctx.n_refs, 0) AS n_refs, ctx.refs
  FROM st LEFT JOIN ctx USING (ask_id)
)
SELECT * FROM (SELECT ask_id, CASE WHEN status <> 'ok' THEN NULL WHEN context = '' THEN 'Uyğun metadata tapılmadı.' ELSE split_part(context, chr(10), 1) END AS answer, CASE WHEN status = 'ok' THEN context END AS context, CASE WHEN status = 'ok' THEN coalesce(refs, []) ELSE [] END AS "references", CASE WHEN status <> 'ok' THEN status END AS error FROM full_ctx) WHERE ask_id = (SELECT min(ask_id) FROM q WHERE k > 0)
