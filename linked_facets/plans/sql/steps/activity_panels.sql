-- uses: boxes
SELECT 'box' AS panel, * RENAME (standard_type AS key1, standard_units AS key2) FROM boxes
UNION ALL BY NAME SELECT 'total' AS panel, '' AS key1, '' AS key2, count(*) AS n FROM selection
UNION ALL BY NAME
SELECT
    'table' AS panel, activity_id::VARCHAR AS key1, '' AS key2,
    row_number() OVER (ORDER BY standard_value NULLS LAST, activity_id) AS n
FROM selection
QUALIFY n <= 50
