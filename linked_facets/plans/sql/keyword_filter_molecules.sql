SELECT
    molregno, pref_name, molecule_type, list(DISTINCT efo_term ORDER BY efo_term) AS matched_terms
FROM molecule_dictionary JOIN drug_indication USING (molregno)
WHERE molecule_type IN ('Small molecule', 'Antibody')
    AND efo_term IN ('drusal carcinoma', 'tavéric disorder, chronic')
GROUP BY ALL
