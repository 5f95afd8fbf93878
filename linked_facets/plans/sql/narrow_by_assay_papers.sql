-- uses: candidate_matches
WITH matches AS (SELECT * EXCLUDE (own_paper) FROM candidate_matches)
SELECT collection, doc_key, count(*) AS n_matches
FROM (UNPIVOT matches ON COLUMNS(*) INTO NAME collection VALUE doc_key)
GROUP BY ALL
