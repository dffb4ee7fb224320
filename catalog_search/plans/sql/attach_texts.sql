-- Vectors joined to their texts.
SELECT v.text_id, v.model, t.obj_type, t.catalog, t.namespace, t.table_name, t.column_name, t.data_type, t.description
FROM item_vectors v JOIN item_texts t USING (text_id)
