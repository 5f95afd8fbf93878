-- uses: checked_lines
SELECT * FROM checked_lines
WHERE reason IS NULL
QUALIFY line_no = max(line_no) OVER (PARTITION BY collection, doc_key)
