-- uses: release_texts as texts, english_terms
SELECT
    term,
    doc_key AS doc_id,
    count(*) AS tf,
    list(position ORDER BY position) AS positions,
    (sum(count(*)) OVER (PARTITION BY doc_key))::BIGINT AS field_length,
    count(*) OVER (PARTITION BY term) AS doc_freq
FROM english_terms
WHERE field = 'abstract'
GROUP BY term, doc_key
