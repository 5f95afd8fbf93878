-- uses: searchable_texts as texts, english_terms
SELECT collection, doc_key, list(DISTINCT field ORDER BY field) AS fields
FROM english_terms
WHERE collection <> 'molecules' AND term = 'active'
GROUP BY collection, doc_key
UNION ALL
SELECT collection, doc_key, [field]
FROM word_lists
WHERE collection = 'molecules'
    AND list_has_any(list_transform(words, lambda word: lower(word)), ['not', 'active'])
