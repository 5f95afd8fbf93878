-- uses: extracted_documents
SELECT
    collection,
    source_rows,
    count(doc) AS extracted,
    count(doc) FILTER (year IS NULL OR year BETWEEN 1000 AND 9999) AS loaded,
    count(doc) FILTER (year NOT BETWEEN 1000 AND 9999) AS failed
FROM (
    SELECT 'activities' AS collection, count(*) AS source_rows FROM activities
    UNION ALL SELECT 'assays', count(*) FROM assays
    UNION ALL SELECT 'molecules', count(*) FROM molecule_dictionary
    UNION ALL SELECT 'papers', count(*) FROM docs
    UNION ALL SELECT 'target', count(*) FROM target_dictionary
) LEFT JOIN extracted_documents USING (collection)
GROUP BY collection, source_rows
