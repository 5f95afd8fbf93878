SELECT
    assay_type, assay_tissue, confidence_score,
    count(*) AS n,
    count(*) / sum(count(*)) OVER (PARTITION BY assay_type, assay_tissue) AS share
FROM assays
WHERE assay_type IS NOT NULL AND assay_tissue IS NOT NULL AND confidence_score IS NOT NULL
GROUP BY assay_type, assay_tissue, confidence_score
