SELECT
    *,
    regexp_matches(lower(activity_comment), 'not active|inactive') AS inactive
FROM activities
