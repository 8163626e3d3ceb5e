-- Every word and marker of the prepared lyrics, with its place in the song.
-- uses: prepared_lyrics
SELECT song_id, (generate_subscripts(words, 1) - 1)::INT AS token_num, unnest(words) AS word
FROM (SELECT song_id, string_split(prepped, ' ') AS words FROM prepared_lyrics WHERE prepped <> '')
