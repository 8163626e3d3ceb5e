-- Prepared lyrics with a placeholder for every word that is not kept.
-- uses: prepared_lyrics, prepared_words, corpus_vocabulary
SELECT song_id, coalesce(string_agg(if(NOT kept, 'replace', word), ' ' ORDER BY token_num), '') AS reduced_text,
       count(word) AS n_words, count(*) FILTER (NOT kept) AS n_replaced
FROM prepared_lyrics LEFT JOIN prepared_words USING (song_id) LEFT JOIN corpus_vocabulary USING (word)
GROUP BY song_id
