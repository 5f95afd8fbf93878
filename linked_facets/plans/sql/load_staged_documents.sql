-- uses: checked_lines
SELECT
    collection,
    count(*) AS n_lines,
    count(*) - count(reason) AS n_accepted,
    count(reason) AS n_refused,
    count(DISTINCT doc_key) FILTER (reason IS NULL) AS n_documents,
    n_accepted - n_documents AS n_replaced
FROM checked_lines
GROUP BY collection
