-- uses: build_molecules
SELECT * FROM build_molecules WHERE therapeutic_flag = 1
