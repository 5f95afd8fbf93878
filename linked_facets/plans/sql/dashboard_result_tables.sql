-- uses: build_activities, build_assays, build_molecules, build_papers, build_targets
WITH shown(collection, doc_key, fields, first_number, first_text, second, third) AS (
    SELECT 'activities', activity_id, ['standard_value', 'standard_type', 'standard_units'],
        standard_value, NULL, standard_type, [standard_units] FROM build_activities
    UNION ALL SELECT 'assays', assay_id, ['confidence_score', 'assay_organism', 'description'],
        confidence_score, NULL, assay_organism, [description] FROM build_assays
    UNION ALL SELECT 'molecules', molregno, ['full_mwt', 'pref_name', 'synonyms'],
        full_mwt, NULL, pref_name, synonyms FROM build_molecules
    UNION ALL SELECT 'papers', doc_id, ['year', 'journal', 'title'],
        year(year), NULL, journal, [title] FROM build_papers
    UNION ALL SELECT 'target', tid, ['target_type', 'pref_name', 'synonyms'],
        NULL, target_type, pref_name, synonyms FROM build_targets
), page AS (
    SELECT
        *,
        row_number() OVER (
            PARTITION BY collection ORDER BY
                first_number DESC NULLS LAST, first_text DESC NULLS LAST, second NULLS LAST, doc_key
        ) AS position,
        count(*) OVER (PARTITION BY collection) AS n_total
    FROM shown
    QUALIFY (position - 1) // 50 = ((n_total + 1) // 2 - 1) // 50
)
SELECT
    collection, doc_key, unnest(fields) AS field, position, n_total,
    unnest([first_number, NULL, NULL]) AS number_value,
    unnest(list_transform(
        [[first_text], [second], third], lambda texts: CASE WHEN texts[1] NOT NULL THEN texts END
    )) AS text_values
FROM page
