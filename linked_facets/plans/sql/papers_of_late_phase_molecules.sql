-- uses: build_molecules
SELECT doc_id, journal, title, count(*) AS n_molecules
FROM (SELECT unnest(compound_doc_id) AS doc_id FROM build_molecules WHERE max_phase_for_ind = 4)
JOIN docs USING (doc_id)
GROUP BY ALL
