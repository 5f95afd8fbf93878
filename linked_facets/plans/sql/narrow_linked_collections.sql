-- uses: build_activities, build_assays, build_molecules, build_papers
WITH chains AS (
    SELECT
        p.doc_id AS papers, m.molregno AS molecules, a.activity_id AS activities,
        s.assay_id AS assays, t.tid AS target
    FROM build_papers p
    JOIN (SELECT molregno, molecule_type, unnest(compound_doc_id) AS doc_id FROM build_molecules) m
        ON m.doc_id = p.doc_id
    JOIN build_activities a ON a.molregno = m.molregno
    JOIN build_assays s ON s.assay_id = a.assay_id
    JOIN target_dictionary t ON t.tid = s.tid
    WHERE p.year >= '2005-01-01' AND m.molecule_type = 'Small molecule'
        AND a.standard_units = 'nM' AND a.standard_value > 0 AND a.standard_value <= 1000
        AND s.confidence_score >= 7 AND t.organism = 'Hominella ficta'
)
SELECT *, count(*) OVER (PARTITION BY collection) AS n_selected
FROM (SELECT DISTINCT * FROM (UNPIVOT chains ON COLUMNS(*) INTO NAME collection VALUE doc_key))
