-- uses: release_texts as texts, english_terms
SELECT doc_key AS assay_id, count(DISTINCT term) AS n_matched, n_matched = 3 AS matches_all
FROM english_terms
WHERE field = 'description' AND term IN ('inhibition', 'kinase', 'activity')
GROUP BY doc_key
