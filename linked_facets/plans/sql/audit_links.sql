-- uses: build_assays, build_molecules, build_papers
WITH relations(relation, named) AS (VALUES
    ('activities.molregno', 'molecules'), ('activities.assay_id', 'assays'),
    ('activities.doc_id', 'papers'), ('assays.tid', 'target'), ('assays.doc_id', 'papers'),
    ('molecules.compound_doc_id', 'papers')
), documents AS (
    SELECT 'activities.molregno' AS relation, [molregno] AS ids FROM activities
    UNION ALL SELECT 'activities.assay_id', [assay_id] FROM activities
    UNION ALL SELECT 'activities.doc_id', [doc_id] FROM activities
    UNION ALL SELECT 'assays.tid', [tid] FROM build_assays
    UNION ALL SELECT 'assays.doc_id', [doc_id] FROM build_assays
    UNION ALL SELECT 'molecules.compound_doc_id', compound_doc_id FROM build_molecules
), links AS (
    SELECT * FROM (SELECT relation, unnest(ids) AS id FROM documents) WHERE id IS NOT NULL
), known AS (
    SELECT relation, id
    FROM relations JOIN (
        SELECT 'molecules' AS named, molregno AS id FROM build_molecules
        UNION ALL SELECT 'assays', assay_id FROM build_assays
        UNION ALL SELECT 'papers', doc_id FROM build_papers
        UNION ALL SELECT 'target', tid FROM target_dictionary
    ) USING (named)
), findings AS (
    SELECT relation, 'document' AS finding FROM documents
    UNION ALL SELECT relation, 'unlinked' FROM documents WHERE ids[1] IS NULL
    UNION ALL SELECT relation, 'link' FROM links
    UNION ALL SELECT relation, 'broken' FROM links ANTI JOIN known USING (relation, id)
    UNION ALL SELECT relation, 'unnamed' FROM known ANTI JOIN links USING (relation, id)
)
SELECT
    relation,
    count(*) FILTER (finding = 'document') AS n_documents,
    count(*) FILTER (finding = 'unlinked') AS n_unlinked,
    count(*) FILTER (finding = 'link') AS n_links,
    count(*) FILTER (finding = 'broken') AS n_broken,
    count(*) FILTER (finding = 'unnamed') AS n_unreferenced
FROM relations LEFT JOIN findings USING (relation)
GROUP BY relation
