-- uses: medicines as selection, indication_cells, phase_indications, source_indications
SELECT
    'table' AS panel, molregno::VARCHAR AS key1, '' AS key2,
    row_number() OVER (ORDER BY pref_name NULLS LAST, molregno) AS n
FROM selection
QUALIFY n <= 50
UNION ALL SELECT 'total', '', '', count(*) FROM selection
UNION ALL SELECT 'heatmap', molecule_type, efo_term, n FROM indication_cells
UNION ALL SELECT 'phase', phase::VARCHAR, '', phase_n FROM top_phases
UNION ALL SELECT 'phase_indication', phase::VARCHAR, efo_term, n FROM phase_indications
UNION ALL SELECT 'source', src_short_name, '', source_n FROM top_sources
UNION ALL SELECT 'source_indication', src_short_name, efo_term, n FROM source_indications
