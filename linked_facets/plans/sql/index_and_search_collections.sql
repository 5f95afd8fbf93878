-- uses: merged_texts as texts, english_terms
WITH terms AS (
    FROM english_terms WHERE field_type = 'english'
    UNION ALL BY NAME
    SELECT
        * EXCLUDE (words), lower(unnest(words)) AS term,
        generate_subscripts(words, 1) - 1 AS position
    FROM word_lists WHERE field_type = 'standard'
), wanted AS (
    SELECT
        search_no::BIGINT AS search_no, slop, field_type, unnest(slots) AS term,
        generate_subscripts(slots, 1) - 1 AS place, list_count(slots) AS n_terms,
        list_any_value(slots) AS first_term
    FROM (VALUES
        (1, 0, 'english', ['inhibition', NULL, 'kinase']),
        (1, 0, 'standard', ['inhibition', 'of', 'kinase']),
        (2, 8, 'english', ['receptor', 'binding', 'activity']),
        (2, 8, 'standard', ['receptor', 'binding', 'activity']),
        (3, 1, 'english', [NULL, 'active']),
        (3, 1, 'standard', ['not', 'active'])
    ) phrases(search_no, slop, field_type, slots)
), shifted AS (
    SELECT *, position - place AS shift FROM terms JOIN wanted USING (field_type, term)
), windows AS (
    SELECT *, unnest(range(shift - slop, shift + 1)) AS lowest FROM shifted WHERE term = first_term
), matches AS (
    SELECT search_no, collection, doc_key, field, w.is_staged, w.position, w.lowest, w.n_terms
    FROM windows w JOIN shifted s USING (search_no, collection, doc_key, field)
    WHERE s.shift BETWEEN w.lowest AND w.lowest + w.slop
    GROUP BY ALL
    HAVING count(DISTINCT s.term) = w.n_terms
)
SELECT
    search_no, collection, doc_key, field, count(DISTINCT position) AS n_occurrences,
    min(position) AS first_position, is_staged AS staged
FROM matches
GROUP BY ALL
