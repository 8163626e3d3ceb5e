-- Every word of the prepared lyrics as the token that the models read.
-- uses: prepared_words, similar_word_replacements
SELECT song_id, token_num, if(outcome = 'no_match', 'replace', replacement) AS token
FROM prepared_words JOIN similar_word_replacements USING (word)
