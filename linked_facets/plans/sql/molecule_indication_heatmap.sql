-- uses: extracted_molecules as selection, indication_cells
SELECT * FROM indication_cells
