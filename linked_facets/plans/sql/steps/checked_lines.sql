-- uses: declared_fields, parsed_lines
WITH items AS (
    SELECT line_no, field, field_type, unnest(
        CASE WHEN is_list AND json_type(doc, field) = 'ARRAY'
            THEN json_extract(json_extract(doc, field), '$[*]')
            ELSE [json_extract(doc, field)]
        END
    ) AS item
    FROM parsed_lines JOIN declared_fields USING (collection)
), spelled AS (
    SELECT
        *,
        json_type(item) AS kind,
        json_extract_string(item, '$') AS text,
        regexp_full_match(text, '-?[0-9]+') AS is_integer
    FROM items
), misfits AS (
    SELECT line_no, list(DISTINCT field ORDER BY field) AS fields
    FROM spelled
    WHERE kind <> 'NULL' AND NOT coalesce(CASE field_type
        WHEN 'long' THEN is_integer AND try_cast(text AS BIGINT) IS NOT NULL
        WHEN 'year' THEN is_integer AND try_cast(text AS BIGINT) BETWEEN 1000 AND 9999
        WHEN 'double' THEN regexp_full_match(text, '-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][-+]?[0-9]+)?')
        WHEN 'boolean' THEN kind <> 'VARCHAR' AND text IN ('true', 'false', '0', '1')
        ELSE kind = 'VARCHAR' OR is_integer
    END, false)
    GROUP BY line_no
)
SELECT
    parsed_lines.*,
    CASE
        WHEN key_field IS NULL THEN 'unknown_collection'
        WHEN doc IS NULL THEN 'malformed'
        WHEN json_extract_string(doc, key_field) IS NULL THEN 'missing_key'
        WHEN fields IS NOT NULL THEN 'bad_value'
    END AS reason,
    CASE WHEN reason = 'bad_value' THEN fields ELSE [] END AS bad_fields,
    try_cast(json_extract_string(doc, key_field) AS BIGINT) AS doc_key
FROM parsed_lines LEFT JOIN misfits USING (line_no)
