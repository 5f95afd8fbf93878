SELECT
    molregno,
    count(*) AS n_records,
    string_agg(compound_name, '|' ORDER BY compound_name) AS compound_name,
    string_agg(doc_id::VARCHAR, '|' ORDER BY doc_id) AS compound_doc_id,
    string_agg(code, '|' ORDER BY code) AS src_short_name,
    string_agg(description, '|' ORDER BY description) AS compound_source_description
FROM compound_records LEFT JOIN code_lists ON code_set = 'source' AND code_id = src_id
WHERE molregno IS NOT NULL
GROUP BY molregno
