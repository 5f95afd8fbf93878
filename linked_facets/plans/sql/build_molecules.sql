-- uses: extracted_molecules
SELECT * REPLACE (make_date(usan_year, 1, 1) AS usan_year)
FROM extracted_molecules
WHERE usan_year IS NULL OR usan_year BETWEEN 1000 AND 9999
