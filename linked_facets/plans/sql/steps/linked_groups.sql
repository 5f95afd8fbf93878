WITH RECURSIVE links AS (
    SELECT DISTINCT a.node, b.node AS other FROM memberships a JOIN memberships b USING (shared)
), reached(node, origin) AS (
    SELECT DISTINCT node, node FROM memberships
    UNION
    SELECT other, origin FROM reached JOIN links USING (node) WHERE other > origin
)
SELECT node, min(origin) AS group_id, count(*) OVER (PARTITION BY min(origin)) AS group_size
FROM reached
GROUP BY node
