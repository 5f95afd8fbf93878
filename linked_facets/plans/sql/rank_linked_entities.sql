-- uses: network_arcs
WITH RECURSIVE scores(kind, node_id, degree, n_nodes, iteration, score) AS (
    SELECT kind, node_id, count(*), count(*) OVER (), 0, 1 / count(*) OVER ()
    FROM network_arcs
    GROUP BY kind, node_id
    UNION ALL
    SELECT
        to_kind, to_id, count(*), n_nodes, iteration + 1,
        0.15 / n_nodes + 0.85 * sum(score / degree)
    FROM scores JOIN network_arcs USING (kind, node_id)
    WHERE iteration < 20
    GROUP BY to_kind, to_id, n_nodes, iteration
)
SELECT kind, node_id, degree, score FROM scores WHERE iteration = 20
