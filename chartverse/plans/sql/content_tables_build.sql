-- Every token of the reduced corpus with its song.
-- uses: song_corpus, lyric_tokens
SELECT * EXCLUDE (lyrics) FROM song_corpus JOIN lyric_tokens USING (song_id)
