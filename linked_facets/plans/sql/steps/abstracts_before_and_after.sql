-- uses: staged_papers
SELECT 'before' AS field, doc_id AS doc_key, abstract AS text FROM docs
UNION ALL SELECT 'after', doc_id, abstract FROM docs ANTI JOIN staged_papers USING (doc_id)
UNION ALL SELECT 'after', doc_id, abstract FROM staged_papers
