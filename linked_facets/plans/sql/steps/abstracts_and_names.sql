SELECT 'abstract' AS field, doc_id AS doc_key, NULL AS name, abstract AS text FROM docs
UNION ALL
SELECT DISTINCT 'name', tid, synonym, synonym
FROM target_components JOIN entity_synonyms USING (component_id)
