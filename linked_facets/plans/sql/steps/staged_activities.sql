-- uses: winning_lines
SELECT
    doc_key AS activity_id,
    (doc ->> 'molregno')::BIGINT AS molregno,
    (doc ->> 'assay_id')::BIGINT AS assay_id,
    (doc ->> 'doc_id')::BIGINT AS doc_id,
    doc ->> 'standard_relation' AS standard_relation,
    (doc ->> 'standard_value')::DOUBLE AS standard_value,
    doc ->> 'standard_units' AS standard_units,
    (doc ->> 'standard_flag')::BIGINT AS standard_flag,
    doc ->> 'standard_type' AS standard_type,
    doc ->> 'activity_comment' AS activity_comment,
    doc ->> 'data_validity_comment' AS data_validity_comment,
    (doc ->> 'inactive')::BOOLEAN AS inactive,
    line_no
FROM winning_lines
WHERE collection = 'activities'
