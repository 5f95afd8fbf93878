SELECT tid, t.pref_name, organism, target_type, count(DISTINCT assay_id) AS n_assays
FROM drug_indication
JOIN molecule_dictionary USING (molregno)
JOIN activities USING (molregno)
JOIN assays USING (assay_id)
JOIN target_dictionary t USING (tid)
WHERE efo_term = 'velmoric fever' AND confidence_score >= 4
    AND standard_units = 'nM' AND standard_relation = '='
    AND standard_value > 0 AND standard_value <= 1000
GROUP BY ALL
