-- uses: recent_merged_abstracts as texts, english_terms
WITH found AS (
    SELECT doc_key FROM english_terms
    WHERE term IN ('selective', 'protease')
    GROUP BY doc_key
    HAVING count(DISTINCT term) = 2
), links AS (
    SELECT collection, doc_key, unnest(CASE
        WHEN collection <> 'molecules' THEN [doc ->> 'doc_id']
        WHEN json_type(doc, 'compound_doc_id') = 'ARRAY' THEN doc ->> '$.compound_doc_id[*]'
        ELSE [doc ->> 'compound_doc_id']
    END) AS paper
    FROM merged_documents
    WHERE collection <> 'target'
), direct AS (
    SELECT * FROM merged_documents
    SEMI JOIN (FROM links WHERE paper::BIGINT IN (FROM found)) USING (collection, doc_key)
), hits AS (
    FROM direct
    UNION ALL FROM merged_documents WHERE collection = 'target' AND doc_key IN (
        SELECT try_cast(doc ->> 'tid' AS BIGINT) FROM direct WHERE collection = 'assays'
    )
), entries AS (
    SELECT collection, 'hit' AS panel, doc_key::VARCHAR AS key1, is_staged FROM hits
    UNION ALL SELECT collection, 'facet', doc ->> CASE collection
        WHEN 'activities' THEN 'standard_type'
        WHEN 'assays' THEN 'assay_organism'
        WHEN 'molecules' THEN 'molecule_type'
        WHEN 'papers' THEN 'journal'
        WHEN 'target' THEN 'target_type'
    END, is_staged FROM hits
)
SELECT collection, panel, key1, count(*) AS n, count(*) FILTER (is_staged) AS n_staged
FROM entries
WHERE key1 IS NOT NULL
GROUP BY ALL
