-- uses: abstracts_before_and_after as texts, english_terms
SELECT
    term,
    count(DISTINCT doc_key) FILTER (field = 'before') AS doc_freq_before,
    count(DISTINCT doc_key) FILTER (field = 'after') AS doc_freq_after,
    count(*) FILTER (field = 'after') AS total_tf_after
FROM english_terms
GROUP BY term
