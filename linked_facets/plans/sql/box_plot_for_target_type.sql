-- uses: single_protein_activities as selection, boxes
SELECT * FROM boxes
