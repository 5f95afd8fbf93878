-- uses: release_texts, molecule_texts
SELECT
    CASE field
        WHEN 'description' THEN 'assays' WHEN 'activity_comment' THEN 'activities' ELSE 'papers'
    END AS collection,
    *
FROM release_texts
UNION ALL SELECT 'molecules', * FROM molecule_texts
