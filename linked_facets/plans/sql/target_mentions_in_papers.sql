-- uses: abstracts_and_names as texts, english_terms
WITH name_terms AS (
    SELECT
        doc_key AS tid, name, term,
        position - min(position) OVER whole_name AS shift,
        count(*) OVER whole_name AS n_terms
    FROM english_terms
    WHERE field = 'name'
    WINDOW whole_name AS (PARTITION BY doc_key, name)
), occurrences AS (
    SELECT doc_key AS doc_id, tid, position - shift AS start
    FROM english_terms JOIN name_terms USING (term)
    WHERE field = 'abstract'
    GROUP BY doc_key, tid, name_terms.name, n_terms, start
    HAVING count(*) = n_terms
)
SELECT
    doc_id,
    tid,
    count(DISTINCT start) AS n_mentions,
    EXISTS (SELECT 1 FROM assays a WHERE a.doc_id = o.doc_id AND a.tid = o.tid) AS has_assay
FROM occurrences o
GROUP BY doc_id, tid
