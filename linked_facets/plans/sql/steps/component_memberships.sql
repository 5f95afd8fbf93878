SELECT tid AS node, component_id AS shared
FROM target_dictionary LEFT JOIN target_components USING (tid)
