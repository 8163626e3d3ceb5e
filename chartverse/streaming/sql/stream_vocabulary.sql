-- Every word's occurrences and songs.
-- uses: prepared_words
SELECT word, count(*) AS n, count(DISTINCT song_id) AS n_songs FROM prepared_words GROUP BY word
