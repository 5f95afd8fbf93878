-- uses: extracted_molecules as selection, phase_indications
SELECT * FROM phase_indications
