-- uses: word_lists
WITH placed AS (
    SELECT * EXCLUDE (words), unnest(words) AS word, generate_subscripts(words, 1) - 1 AS position
    FROM word_lists
), unaccented AS (
    SELECT word, array_to_string(list_transform(
        string_split(lower(regexp_replace(word, '[''’][sS]$', '')), ''),
        lambda c: CASE WHEN regexp_matches(c, '\p{Latin}') THEN strip_accents(c) ELSE c END
    ), '') AS plain
    FROM (SELECT DISTINCT word FROM placed)
)
SELECT
    placed.* EXCLUDE (word),
    replace(replace(replace(translate(plain, 'øł’', 'ol'''), 'ß', 'ss'), 'æ', 'ae'), 'œ', 'oe')
        AS term
FROM placed JOIN unaccented USING (word)
-- The English stop words.
WHERE term NOT IN (
    'a', 'an', 'and', 'are', 'as', 'at', 'be', 'but', 'by', 'for', 'if', 'in', 'into', 'is', 'it',
    'no', 'not', 'of', 'on', 'or', 'such', 'that', 'the', 'their', 'then', 'there', 'these',
    'they', 'this', 'to', 'was', 'will', 'with'
)
