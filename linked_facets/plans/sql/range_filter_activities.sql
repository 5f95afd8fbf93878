-- uses: build_papers
SELECT activity_id, standard_type, standard_value, doc_id, year
FROM activities JOIN build_papers USING (doc_id)
WHERE standard_units = 'nM' AND standard_value >= 1 AND standard_value < 100
    AND year BETWEEN DATE '2004-07-01' AND DATE '2015-01-01'
