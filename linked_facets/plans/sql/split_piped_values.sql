SELECT field, doc_key, list_sort(list_distinct(string_split(text, '|'))) AS items
FROM (
    SELECT 'title' AS field, doc_id AS doc_key, title AS text FROM docs
    UNION ALL SELECT 'helm_notation', molregno, helm_notation FROM molecule_dictionary
    UNION ALL SELECT 'activity_comment', activity_id, activity_comment FROM activities
)
WHERE text IS NOT NULL
