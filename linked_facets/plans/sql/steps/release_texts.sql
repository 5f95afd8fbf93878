SELECT 'title' AS field, doc_id AS doc_key, title AS text FROM docs
UNION ALL SELECT 'abstract', doc_id, abstract FROM docs
UNION ALL SELECT 'description', assay_id, description FROM assays
UNION ALL SELECT 'activity_comment', activity_id, activity_comment FROM activities
