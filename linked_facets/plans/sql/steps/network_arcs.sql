WITH edges AS (
    SELECT 'molecule' AS kind, molregno AS node_id, doc_id
    FROM compound_records SEMI JOIN molecule_dictionary USING (molregno)
    UNION
    SELECT 'target', tid, doc_id FROM assays SEMI JOIN target_dictionary USING (tid)
), known AS (
    SELECT * FROM edges SEMI JOIN docs USING (doc_id)
)
SELECT kind, node_id, 'paper' AS to_kind, doc_id AS to_id FROM known
UNION ALL SELECT 'paper', doc_id, kind, node_id FROM known
