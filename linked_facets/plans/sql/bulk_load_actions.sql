-- uses: parsed_lines
SELECT
    line_no,
    collection AS _index,
    'document' AS _type,
    CASE WHEN regexp_full_match(json_extract(doc, key_field)::VARCHAR, '".*"|-?[0-9]+')
        THEN json_extract_string(doc, key_field)
    END AS _id,
    regexp_replace(trim(line, E' \t\r\n'), '[\r\n]', ' ', 'g') AS _source,
    (row_number() OVER (PARTITION BY collection ORDER BY line_no) - 1) // 1000 AS chunk_no
FROM parsed_lines
WHERE key_field IS NOT NULL AND doc IS NOT NULL
