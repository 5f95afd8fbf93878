-- uses: merged_documents
SELECT doc_key, doc ->> 'abstract' AS text
FROM merged_documents
WHERE collection = 'papers' AND try_cast(split_part(doc ->> 'year', '-', 1) AS BIGINT) >= 2005
