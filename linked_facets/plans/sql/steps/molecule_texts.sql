SELECT 'description' AS field, molregno AS doc_key, description AS text FROM molecule_dictionary
