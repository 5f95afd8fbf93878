-- uses: name_memberships as memberships, linked_groups
SELECT node AS molregno, group_id, group_size FROM linked_groups
