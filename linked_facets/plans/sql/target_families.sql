-- uses: component_memberships as memberships, linked_groups
SELECT node AS tid, group_id AS family_id, group_size AS family_size FROM linked_groups
