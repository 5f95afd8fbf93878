-- uses: release_texts as texts, english_terms
WITH selection AS (
    SELECT * FROM docs SEMI JOIN activities USING (doc_id) WHERE year BETWEEN 2005 AND 2020
)
SELECT
    'table' AS panel, doc_id::VARCHAR AS key1,
    row_number() OVER (ORDER BY year DESC, doc_id) AS n, title
FROM selection
QUALIFY n <= 50
UNION ALL SELECT 'total', '', count(*), NULL FROM selection
UNION ALL
SELECT field || '_cloud', term, count(DISTINCT doc_id), NULL
FROM english_terms JOIN selection ON doc_id = doc_key AND field IN ('title', 'abstract')
GROUP BY field, term
QUALIFY row_number() OVER (PARTITION BY field ORDER BY count(DISTINCT doc_id) DESC, term) <= 100
