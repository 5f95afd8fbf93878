-- uses: winning_lines
SELECT
    doc_key AS doc_id,
    doc ->> 'title' AS title,
    doc ->> 'abstract' AS abstract,
    make_date((doc ->> 'year')::BIGINT, 1, 1) AS year
FROM winning_lines
WHERE collection = 'papers'
