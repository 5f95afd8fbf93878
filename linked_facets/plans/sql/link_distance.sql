-- uses: network_arcs
WITH RECURSIVE reached(kind, node_id, distance) USING KEY (kind, node_id) AS (
    SELECT DISTINCT 'molecule', molregno, 0::BIGINT
    FROM drug_indication SEMI JOIN molecule_dictionary USING (molregno)
    WHERE efo_term = 'velmoric fever'
    UNION ALL
    SELECT DISTINCT to_kind, to_id, distance + 1
    FROM reached JOIN network_arcs USING (kind, node_id)
    ANTI JOIN recurring.reached seen ON seen.kind = to_kind AND seen.node_id = to_id
    WHERE to_kind <> 'target'
)
SELECT * FROM reached
