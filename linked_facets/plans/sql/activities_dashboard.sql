-- uses: medicine_binding_activities as selection, activity_panels
SELECT * FROM activity_panels
