SELECT
    activity_id, a.molregno, a.assay_id, a.doc_id,
    standard_type, standard_relation, standard_value, standard_units,
    m.pref_name AS molecule_name, molecule_type,
    assay_type, confidence_score, s.tid,
    t.pref_name AS target_name, organism, target_type,
    journal, year
FROM activities a
LEFT JOIN molecule_dictionary m ON m.molregno = a.molregno
LEFT JOIN assays s ON s.assay_id = a.assay_id
LEFT JOIN target_dictionary t ON t.tid = s.tid
LEFT JOIN docs d ON d.doc_id = a.doc_id
