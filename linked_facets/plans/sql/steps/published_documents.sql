-- uses: build_activities, build_assays, build_molecules, build_papers, build_targets
SELECT 'activities' AS collection, to_json(d) AS doc FROM build_activities d
UNION ALL SELECT 'assays', to_json(d) FROM build_assays d
UNION ALL SELECT 'molecules', to_json(d) FROM build_molecules d
UNION ALL SELECT 'papers', to_json(d) FROM build_papers d
UNION ALL SELECT 'target', to_json(d) FROM build_targets d
