SELECT activities.*
FROM activities JOIN assays USING (assay_id) JOIN target_dictionary USING (tid)
WHERE target_type = 'SINGLE PROTEIN'
