SELECT collection, make_date(number, 1, 1) AS year, count(*) AS n
FROM (
    SELECT 'papers' AS collection, year AS number FROM docs
    UNION ALL SELECT 'molecules', usan_year FROM molecule_dictionary
)
WHERE number BETWEEN 1000 AND 9999
GROUP BY ALL
