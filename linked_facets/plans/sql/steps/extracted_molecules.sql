WITH names AS (
    SELECT molregno, list(synonym) AS synonyms FROM entity_synonyms GROUP BY molregno
), diseases AS (
    SELECT
        molregno,
        max(max_phase_for_ind) AS max_phase_for_ind,
        list(efo_id) AS efo_id,
        list(efo_term) AS efo_term,
        list(mesh_id) AS mesh_id,
        list(mesh_heading) AS mesh_heading
    FROM drug_indication
    GROUP BY molregno
), records AS (
    SELECT
        molregno,
        list(compound_name) AS compound_name,
        list(doc_id) AS compound_doc_id,
        list(description) AS compound_source_description,
        list(code) AS src_short_name
    FROM compound_records LEFT JOIN code_lists ON code_set = 'source' AND code_id = src_id
    GROUP BY molregno
), children AS (
    SELECT
        molregno,
        max_phase_for_ind,
        nullif(list_sort(list_distinct(COLUMNS(* EXCLUDE (molregno, max_phase_for_ind)))), [])
    FROM (FROM names FULL JOIN diseases USING (molregno) FULL JOIN records USING (molregno))
)
SELECT *
FROM molecule_dictionary
LEFT JOIN compound_properties USING (molregno)
LEFT JOIN children USING (molregno)
