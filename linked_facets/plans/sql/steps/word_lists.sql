SELECT * EXCLUDE (text), list_filter(
    regexp_extract_all(text, '(?:\pL+(?:[''’.:]\pL+)*|\p{Nd}+(?:[''’.,;]\p{Nd}+)*|_+)+'),
    lambda word: trim(word, '_') <> ''
) AS words
FROM texts
WHERE text IS NOT NULL
