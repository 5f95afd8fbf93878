-- uses: staged_activities
WITH compared AS (
    SELECT s.activity_id, line_no, a.activity_id IS NULL AS is_new, list_sort(list_distinct([
        if(s.molregno IS DISTINCT FROM a.molregno, 'molregno', NULL),
        if(s.assay_id IS DISTINCT FROM a.assay_id, 'assay_id', NULL),
        if(s.doc_id IS DISTINCT FROM a.doc_id, 'doc_id', NULL),
        if(s.standard_relation IS DISTINCT FROM a.standard_relation, 'standard_relation', NULL),
        if(s.standard_value IS DISTINCT FROM a.standard_value, 'standard_value', NULL),
        if(s.standard_units IS DISTINCT FROM a.standard_units, 'standard_units', NULL),
        if(s.standard_flag IS DISTINCT FROM a.standard_flag, 'standard_flag', NULL),
        if(s.standard_type IS DISTINCT FROM a.standard_type, 'standard_type', NULL),
        if(s.activity_comment IS DISTINCT FROM a.activity_comment, 'activity_comment', NULL),
        if(
            s.data_validity_comment IS DISTINCT FROM a.data_validity_comment,
            'data_validity_comment', NULL
        )
    ])) AS fields
    FROM staged_activities s LEFT JOIN activities a ON s.activity_id = a.activity_id
)
SELECT
    activity_id,
    line_no,
    CASE WHEN is_new THEN 'added' WHEN fields = [] THEN 'unchanged' ELSE 'changed' END AS change,
    CASE WHEN is_new THEN [] ELSE fields END AS changed_fields
FROM compared
