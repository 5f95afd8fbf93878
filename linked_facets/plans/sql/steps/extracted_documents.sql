-- uses: build_activities, build_assays, extracted_molecules, build_targets
SELECT 'activities' AS collection, NULL::BIGINT AS year, to_json(d) AS doc FROM build_activities d
UNION ALL SELECT 'assays', NULL, to_json(d) FROM build_assays d
UNION ALL SELECT 'molecules', usan_year, to_json(d) FROM extracted_molecules d
UNION ALL SELECT 'papers', year, to_json(d) FROM docs d
UNION ALL SELECT 'target', NULL, to_json(d) FROM build_targets d
