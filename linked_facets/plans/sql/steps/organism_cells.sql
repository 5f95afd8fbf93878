SELECT organism, target_type, count(*) AS n
FROM selection
WHERE organism IN (
    SELECT organism FROM selection WHERE organism IS NOT NULL
    GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 20
) AND target_type IN (
    SELECT target_type FROM selection WHERE target_type IS NOT NULL
    GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 10
)
GROUP BY organism, target_type
