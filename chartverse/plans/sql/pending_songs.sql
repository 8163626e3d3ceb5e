-- The catalog songs without a stored lyrics row.
-- uses: song_catalog_build
SELECT title, artist_strip, song_id FROM song_catalog_build ANTI JOIN stored_lyrics USING (song_id)
