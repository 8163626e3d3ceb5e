-- The catalog songs that have lyrics.
-- uses: song_catalog_build
SELECT song_id, song_decade, song_year, gender, artist_strip, title, lyrics
FROM song_catalog_build JOIN stored_lyrics USING (song_id)
WHERE lyrics <> 'song not found'
