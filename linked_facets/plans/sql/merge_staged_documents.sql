-- uses: declared_fields, winning_lines
SELECT collection, count(line_no) AS n_documents
FROM (SELECT DISTINCT collection FROM declared_fields) LEFT JOIN winning_lines USING (collection)
GROUP BY collection
