WITH bucketed AS (
    SELECT
        unnest(['organism', 'target_type', 'all']) AS facet,
        unnest([t.organism, t.target_type, '']) AS value,
        a.molregno,
        a.doc_id
    FROM activities a JOIN assays USING (assay_id) JOIN target_dictionary t USING (tid)
)
SELECT
    facet, value, count(*) AS n_activities,
    count(DISTINCT molregno) AS n_molecules, count(DISTINCT doc_id) AS n_papers
FROM bucketed
WHERE value IS NOT NULL
GROUP BY ALL
