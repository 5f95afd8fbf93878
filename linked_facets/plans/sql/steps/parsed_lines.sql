SELECT
    *,
    CASE WHEN json_valid(line) THEN CASE WHEN json_type(line) = 'OBJECT' THEN line::JSON END END
        AS doc,
    CASE collection
        WHEN 'activities' THEN 'activity_id'
        WHEN 'assays' THEN 'assay_id'
        WHEN 'molecules' THEN 'molregno'
        WHEN 'papers' THEN 'doc_id'
        WHEN 'target' THEN 'tid'
    END AS key_field
FROM (SELECT DISTINCT * FROM staged_lines)
