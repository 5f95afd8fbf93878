-- uses: all_activities as selection, boxes
SELECT * FROM boxes
