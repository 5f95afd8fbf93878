-- uses: declared_fields, extracted_documents
SELECT
    collection, field, field_type, is_list,
    count(doc) AS n_documents,
    count(json_extract_string(doc, field)) FILTER (
        field_type <> 'double' OR isfinite(try_cast(json_extract_string(doc, field) AS DOUBLE))
    ) AS n_filled
FROM declared_fields LEFT JOIN extracted_documents USING (collection)
GROUP BY collection, field, field_type, is_list
