-- uses: build_activities, staged_activities
SELECT *, 'kept' AS outcome FROM build_activities ANTI JOIN staged_activities USING (activity_id)
UNION ALL
SELECT
    * EXCLUDE (line_no),
    CASE WHEN activity_id IN (SELECT activity_id FROM activities) THEN 'replaced' ELSE 'added' END
FROM staged_activities
