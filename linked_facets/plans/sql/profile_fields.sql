-- uses: declared_fields, published_documents
WITH cells AS (
    SELECT collection, field, field_type, CASE WHEN is_list
        THEN json_extract_string(json_extract(doc, field), '$[*]')
        ELSE [json_extract_string(doc, field)]
    END AS items
    FROM declared_fields JOIN published_documents USING (collection)
), spelled AS (
    SELECT * EXCLUDE (items), unnest(items) AS text, generate_subscripts(items, 1) AS place
    FROM cells
), numbers AS (
    SELECT *, CASE
        WHEN field_type IN ('long', 'double') THEN text::DOUBLE
        WHEN field_type = 'year' THEN year(text::DATE)
    END AS number
    FROM spelled
)
SELECT
    collection,
    field,
    count(text) FILTER (place = 1) AS n_filled,
    count(text) AS n_values,
    count(DISTINCT if(number = 0, '0', text)) AS n_distinct,
    min(number) FILTER (isfinite(number)) AS min_value,
    max(number) FILTER (isfinite(number)) AS max_value
FROM declared_fields LEFT JOIN numbers USING (collection, field)
GROUP BY collection, field
