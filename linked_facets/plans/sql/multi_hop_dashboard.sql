-- uses: multi_hop_activities as selection, activity_panels
SELECT * FROM activity_panels
