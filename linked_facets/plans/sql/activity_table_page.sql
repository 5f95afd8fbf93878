SELECT
    activity_id,
    row_number() OVER (
        ORDER BY standard_value DESC NULLS LAST, standard_type NULLS LAST, activity_id
    ) AS position,
    molregno, assay_id, standard_type, standard_relation, standard_value, standard_units
FROM activities
QUALIFY position BETWEEN 1001 AND 1500
