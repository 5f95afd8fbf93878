-- uses: build_term_postings
WITH scores AS (
    SELECT
        doc_id,
        count(*) / (SELECT count(*) FROM query_terms) * sum(
            sqrt(tf) * pow(1 + ln((SELECT count(*) FROM docs) / (doc_freq + 1)), 2)
            / sqrt(field_length)
        ) AS score
    FROM build_term_postings JOIN query_terms USING (term)
    GROUP BY doc_id
)
SELECT doc_id, row_number() OVER (ORDER BY round(score, 9) DESC, doc_id) AS rank, title, score
FROM scores JOIN docs USING (doc_id)
QUALIFY rank <= 100
