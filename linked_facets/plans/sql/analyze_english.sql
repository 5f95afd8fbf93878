-- uses: release_texts as texts, english_terms
SELECT field, doc_key, coalesce(terms, []) AS terms, coalesce(positions, []) AS positions
FROM word_lists LEFT JOIN (
    SELECT
        field, doc_key,
        list(term ORDER BY position) AS terms,
        list(position ORDER BY position) AS positions
    FROM english_terms
    GROUP BY field, doc_key
) USING (field, doc_key)
