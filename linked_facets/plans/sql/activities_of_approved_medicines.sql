-- uses: build_activities, build_molecules, build_papers
SELECT * FROM build_activities
SEMI JOIN (FROM build_molecules WHERE max_phase_for_ind = 4) USING (molregno)
ANTI JOIN (FROM build_papers WHERE doc_type = 'PATENT') USING (doc_id)
