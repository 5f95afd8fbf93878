-- uses: build_activities, build_assays, build_molecules
SELECT * FROM build_activities
WHERE inactive IS NOT TRUE
    AND molregno IN (SELECT molregno FROM build_molecules WHERE therapeutic_flag = 1)
    AND assay_id IN (SELECT assay_id FROM build_assays WHERE assay_type = 'B')
