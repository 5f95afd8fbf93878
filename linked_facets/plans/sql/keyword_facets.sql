SELECT
    facet, value,
    row_number() OVER (PARTITION BY facet ORDER BY count(*) DESC, value) AS rank,
    count(*) AS n
FROM (
    SELECT 'target_organism' AS facet, organism AS value FROM target_dictionary
    UNION ALL SELECT 'assay_organism', assay_organism FROM assays
    UNION ALL SELECT 'assay_type', assay_type FROM assays
)
WHERE value IS NOT NULL
GROUP BY facet, value
QUALIFY rank <= 20
