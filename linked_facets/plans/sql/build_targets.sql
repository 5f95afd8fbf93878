SELECT
    t.*,
    (
        SELECT list(DISTINCT synonym ORDER BY synonym)
        FROM target_components c JOIN entity_synonyms USING (component_id)
        WHERE c.tid = t.tid AND synonym IS NOT NULL
    ) AS synonyms,
    (SELECT min(accession) FROM target_components c WHERE c.tid = t.tid) AS accession
FROM target_dictionary t
