SELECT molregno, public_id, pref_name, molecule_type
FROM molecule_dictionary
WHERE molregno IN (
    SELECT molregno FROM activities
    WHERE standard_units = 'nM' AND standard_relation = '='
        AND standard_value > 0 AND standard_value <= 100
)
