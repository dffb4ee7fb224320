-- Does the lower-cased question contain a table keyword ('İ' lower-cased with full case mapping).
SELECT ask_id,
       coalesce(list_has_any(list_transform(['cədvəl', 'cedvel', 'table', 'cədvəli'],
                lambda k: contains(lower(replace(question, 'İ', 'i' || chr(775))), k)), [true]), false) AS wants_table
FROM (SELECT DISTINCT ON (ask_id) * FROM asks)
