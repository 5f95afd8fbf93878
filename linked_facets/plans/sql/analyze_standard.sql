-- uses: molecule_texts as texts, word_lists
SELECT doc_key AS molregno, list_transform(words, lambda word: lower(word)) AS terms
FROM word_lists
