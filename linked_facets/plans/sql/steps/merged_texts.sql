-- uses: declared_fields, merged_documents
SELECT collection, doc_key, field, field_type, is_staged, doc ->> field AS text
FROM merged_documents JOIN declared_fields USING (collection)
WHERE field_type IN ('english', 'standard')
