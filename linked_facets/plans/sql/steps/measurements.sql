SELECT molregno, tid, assay_id, standard_value, 9 - log10(standard_value) AS potency
FROM activities JOIN assays USING (assay_id)
WHERE molregno IS NOT NULL AND tid IS NOT NULL
    AND standard_units = 'nM' AND standard_relation = '='
    AND isfinite(standard_value) AND standard_value > 0
