-- uses: build_assays, build_molecules, build_papers
SELECT 'activities' AS collection, count(*) AS n_documents FROM activities
UNION ALL SELECT 'assays', count(*) FROM build_assays
UNION ALL SELECT 'molecules', count(*) FROM build_molecules
UNION ALL SELECT 'papers', count(*) FROM build_papers
UNION ALL SELECT 'target', count(*) FROM target_dictionary
