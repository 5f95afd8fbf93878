-- uses: extracted_molecules as selection, source_indications
SELECT * FROM source_indications
