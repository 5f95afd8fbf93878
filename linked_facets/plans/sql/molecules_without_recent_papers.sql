-- uses: medicines
SELECT molregno, pref_name, coalesce(len(compound_doc_id), 0) AS n_papers
FROM medicines
ANTI JOIN (
    SELECT molregno FROM compound_records JOIN docs USING (doc_id) WHERE year BETWEEN 2010 AND 9999
) USING (molregno)
