WITH measured AS (
    SELECT *, log10(standard_value) AS x
    FROM activities
    WHERE isfinite(standard_value) AND standard_value > 0
), fences AS (
    SELECT
        standard_type, standard_units,
        quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.75) AS q3,
        q1 - 1.5 * (q3 - q1) AS low, q3 + 1.5 * (q3 - q1) AS high
    FROM measured
    GROUP BY standard_type, standard_units
)
SELECT
    activity_id, standard_type, standard_units, standard_value,
    CASE WHEN x > high THEN 'high' ELSE 'low' END AS side,
    pow(10, CASE WHEN x > high THEN high ELSE low END) AS fence
FROM measured JOIN fences USING (standard_type, standard_units)
WHERE x < low - 1e-9 OR x > high + 1e-9
