-- uses: declared_fields, parsed_lines
WITH sightings AS (
    SELECT collection, field, json_extract(doc, field) AS value, json_type(value) AS shape
    FROM (SELECT *, unnest(json_keys(doc)) AS field FROM parsed_lines WHERE key_field IS NOT NULL)
    ANTI JOIN (
        SELECT * FROM declared_fields
        WHERE field NOT IN (
            'assay_test_type', 'assay_strain', 'assay_tissue', 'assay_subcellular_fraction',
            'accession'
        )
    ) USING (collection, field)
), summary AS (
    SELECT
        collection,
        field,
        list_distinct(flatten(list(list_transform(
            CASE WHEN shape = 'ARRAY' THEN json_extract(value, '$[*]') ELSE [value] END,
            lambda item: CASE WHEN regexp_full_match(item::VARCHAR, '-?[0-9]+')
                THEN 'INTEGER' ELSE nullif(json_type(item), 'NULL') END
        )))) AS kinds,
        bool_or(shape = 'ARRAY') AS has_list,
        count(*) AS n_lines,
        count(*) FILTER (shape <> 'NULL') AS n_filled
    FROM sightings
    GROUP BY collection, field
)
SELECT
    collection,
    field,
    CASE
        WHEN kinds = [] THEN 'unknown'
        WHEN kinds = ['INTEGER'] THEN 'long'
        WHEN list_has_all(['INTEGER', 'DOUBLE'], kinds) THEN 'double'
        WHEN kinds = ['BOOLEAN'] THEN 'boolean'
        WHEN kinds = ['OBJECT'] THEN 'object'
        ELSE 'keyword'
    END AS field_type,
    has_list, n_lines, n_filled
FROM summary
