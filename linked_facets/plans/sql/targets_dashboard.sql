-- uses: target_links, confident_targets as selection, organism_cells
SELECT
    'table' AS panel, tid::VARCHAR AS key1, '' AS key2,
    row_number() OVER (ORDER BY pref_name NULLS LAST, tid) AS n,
    registry_url, protein_url
FROM selection JOIN target_links USING (tid)
QUALIFY n <= 50
UNION ALL SELECT 'total', '', '', count(*), NULL, NULL FROM selection
UNION ALL SELECT 'heatmap', organism, target_type, n, NULL, NULL FROM organism_cells
UNION ALL (
    SELECT 'organism', organism, '', count(*), NULL, NULL
    FROM selection
    WHERE organism IS NOT NULL
    GROUP BY organism ORDER BY count(*) DESC, organism LIMIT 20
)
