-- uses: all_targets as selection, organism_cells
SELECT * FROM organism_cells
