-- uses: build_term_postings
WITH counts AS (
    SELECT DISTINCT
        journal,
        term,
        count(*) OVER (PARTITION BY journal, term) AS n_journal,
        doc_freq AS n_all,
        count(DISTINCT doc_id) OVER (PARTITION BY journal) AS in_journal,
        count(DISTINCT doc_id) OVER () AS in_all
    FROM build_term_postings JOIN docs USING (doc_id)
), scored AS (
    SELECT *, n_journal / in_journal AS f, n_all / in_all AS b, (f - b) * f / b AS score FROM counts
)
SELECT
    journal, term,
    row_number() OVER (PARTITION BY journal ORDER BY round(score, 9) DESC, term) AS rank,
    n_journal, n_all, score
FROM scored
WHERE journal IS NOT NULL AND n_journal >= 3 AND f > b
QUALIFY rank <= 10
