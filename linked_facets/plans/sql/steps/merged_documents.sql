-- uses: published_documents, winning_lines
WITH imported AS (
    SELECT collection, doc, (doc ->> CASE collection
        WHEN 'activities' THEN 'activity_id'
        WHEN 'assays' THEN 'assay_id'
        WHEN 'molecules' THEN 'molregno'
        WHEN 'papers' THEN 'doc_id'
        WHEN 'target' THEN 'tid'
    END)::BIGINT AS doc_key
    FROM published_documents
)
SELECT *, false AS is_staged FROM imported ANTI JOIN winning_lines USING (collection, doc_key)
UNION ALL SELECT collection, doc, doc_key, true FROM winning_lines
