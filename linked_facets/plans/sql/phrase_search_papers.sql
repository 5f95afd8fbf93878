-- uses: release_texts as texts, english_terms
SELECT doc_key AS doc_id, field, count(*) AS n_occurrences, min(a.position) AS first_position
FROM english_terms a JOIN english_terms b USING (field, doc_key)
WHERE field IN ('title', 'abstract')
    AND a.term = 'inhibition' AND b.term = 'kinase' AND b.position = a.position + 2
GROUP BY doc_key, field
