-- uses: build_activities, build_assays, build_molecules, build_papers
SELECT
    a.activity_id AS activities, s.assay_id AS assays, m.molregno AS molecules, p.doc_id AS papers,
    t.tid AS target, a.doc_id AS own_paper
FROM build_activities a
JOIN build_assays s ON s.assay_id = a.assay_id
JOIN build_molecules m ON m.molregno = a.molregno
JOIN build_papers p ON p.doc_id = s.doc_id
JOIN target_dictionary t ON t.tid = s.tid
WHERE list_contains(m.compound_doc_id, p.doc_id)
    AND p.doc_type IN ('PUBLICATION', 'DATASET') AND m.molecule_type = 'Small molecule'
    AND a.inactive IS NOT TRUE AND s.confidence_score >= 4 AND t.target_type = 'SINGLE PROTEIN'
