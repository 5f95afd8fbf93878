SELECT * REPLACE (make_date(year, 1, 1) AS year)
FROM docs
WHERE year IS NULL OR year BETWEEN 1000 AND 9999
