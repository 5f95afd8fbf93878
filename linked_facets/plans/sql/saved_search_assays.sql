-- uses: release_texts as texts, english_terms
SELECT assay_id, assay_type, tid, confidence_score, assay_organism, assay_tissue
FROM assays
WHERE confidence_score >= 4 AND tid IS NOT NULL
    AND (assay_type = 'B' OR assay_id IN (
        SELECT doc_key FROM english_terms WHERE field = 'description' AND term = 'agonist'
    ))
    AND assay_organism IS DISTINCT FROM 'Murella parva'
    AND assay_tissue IS DISTINCT FROM 'Liver'
