-- uses: build_activities, build_assays, build_molecules, build_papers
SELECT * FROM build_activities
ANTI JOIN (SELECT doc_id FROM build_papers WHERE doc_type = 'PATENT') USING (doc_id)
WHERE assay_id IN (
    SELECT assay_id FROM build_assays JOIN target_dictionary USING (tid)
    WHERE target_type = 'SINGLE PROTEIN'
) AND (
    molregno IN (SELECT molregno FROM build_molecules WHERE therapeutic_flag = 1)
    OR assay_id IN (
        SELECT assay_id FROM build_assays JOIN build_papers USING (doc_id) WHERE year >= '2010-01-01'
    )
)
