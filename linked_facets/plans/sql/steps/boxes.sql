SELECT
    standard_type,
    standard_units,
    count(*) AS n,
    min(standard_value) AS min_value,
    quantile_cont(standard_value, 0.25) AS q1,
    quantile_cont(standard_value, 0.5) AS median,
    quantile_cont(standard_value, 0.75) AS q3,
    max(standard_value) AS max_value
FROM selection
WHERE isfinite(standard_value) AND standard_type IS NOT NULL AND standard_units IS NOT NULL
GROUP BY standard_type, standard_units
