-- uses: release_texts as texts, english_terms
SELECT
    field, term,
    row_number() OVER (PARTITION BY field ORDER BY count(DISTINCT doc_key) DESC, term) AS rank,
    count(DISTINCT doc_key) AS n
FROM english_terms
WHERE field <> 'activity_comment'
GROUP BY field, term
QUALIFY rank <= 100
