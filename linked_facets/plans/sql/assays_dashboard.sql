-- uses: build_assays, release_texts as texts, english_terms
WITH selection AS (
    SELECT * FROM build_assays
    WHERE tid IN (SELECT tid FROM target_dictionary WHERE target_type = 'SINGLE PROTEIN')
), buckets AS (
    SELECT 'organism' AS panel, 20 AS size, assay_id, assay_organism AS value FROM selection
    UNION SELECT 'type_cloud', 20, assay_id, assay_desc FROM selection
    UNION
    SELECT 'description_cloud', 100, assay_id, term
    FROM english_terms JOIN selection ON assay_id = doc_key AND field = 'description'
)
SELECT
    'confidence' AS panel, assay_type AS key1, assay_tissue AS key2,
    confidence_score::VARCHAR AS key3, count(*) AS n,
    count(*) / sum(count(*)) OVER (PARTITION BY assay_type, assay_tissue) AS share
FROM selection
WHERE assay_tissue IS NOT NULL AND confidence_score IS NOT NULL
GROUP BY assay_type, assay_tissue, confidence_score
UNION ALL SELECT 'total', '', '', '', count(*), NULL FROM selection
UNION ALL
SELECT panel, value, '', '', count(*), NULL
FROM buckets
WHERE value IS NOT NULL
GROUP BY panel, size, value
QUALIFY row_number() OVER (PARTITION BY panel ORDER BY count(*) DESC, value) <= size
UNION ALL
SELECT
    'table', assay_id::VARCHAR, '', '',
    row_number() OVER (ORDER BY confidence_score DESC NULLS LAST, assay_id) AS n, NULL
FROM selection
QUALIFY n <= 50
