SELECT molregno AS node, nullif(nullif(lower(trim(name, ' ')), ''), 'unnamed') AS shared
FROM (
    SELECT molregno, pref_name AS name FROM molecule_dictionary
    UNION ALL
    SELECT molregno, synonym FROM entity_synonyms SEMI JOIN molecule_dictionary USING (molregno)
)
