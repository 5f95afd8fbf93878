SELECT
    t.tid,
    count(DISTINCT s.assay_id) AS n_assays,
    count(activity_id) AS n_activities,
    count(*) FILTER (regexp_matches(lower(activity_comment), 'not active|inactive')) AS n_inactive,
    count(DISTINCT molregno) AS n_molecules,
    count(DISTINCT a.doc_id) AS n_papers,
    min(year) AS first_year,
    max(year) AS last_year
FROM target_dictionary t
LEFT JOIN assays s ON s.tid = t.tid
LEFT JOIN activities a ON a.assay_id = s.assay_id
LEFT JOIN docs d ON d.doc_id = a.doc_id AND year BETWEEN 1000 AND 9999
GROUP BY t.tid
