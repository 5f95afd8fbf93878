WITH pairs AS (SELECT molecule_type, unnest(efo_term) AS efo_term FROM selection)
SELECT molecule_type, efo_term, count(*) AS n
FROM pairs
WHERE molecule_type IN (
    SELECT molecule_type FROM selection WHERE molecule_type IS NOT NULL
    GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 10
) AND efo_term IN (SELECT efo_term FROM pairs GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 20)
GROUP BY molecule_type, efo_term
