-- uses: build_term_postings
SELECT molregno, public_id, list(DISTINCT doc_id ORDER BY doc_id) AS matched_doc_ids
FROM molecule_dictionary JOIN compound_records USING (molregno)
WHERE doc_id IN (SELECT doc_id FROM build_term_postings WHERE term = 'selective')
    AND doc_id IN (SELECT doc_id FROM build_term_postings WHERE term = 'protease')
GROUP BY ALL
