-- uses: build_assays, build_molecules
WITH selection AS (
    SELECT doc_id FROM docs WHERE doc_type = 'PUBLICATION' AND year BETWEEN 2005 AND 2020
)
SELECT 'activities' AS collection, count(*) AS n_linked, count(DISTINCT doc_id) AS n_papers
FROM activities JOIN selection USING (doc_id)
UNION ALL
SELECT 'assays', count(*), count(DISTINCT doc_id) FROM build_assays JOIN selection USING (doc_id)
UNION ALL
SELECT 'molecules', count(DISTINCT molregno), count(DISTINCT doc_id)
FROM (SELECT molregno, unnest(compound_doc_id) AS doc_id FROM build_molecules)
JOIN selection USING (doc_id)
