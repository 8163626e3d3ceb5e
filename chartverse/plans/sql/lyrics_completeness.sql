-- Songs per decade and state of their lyrics.
-- uses: song_catalog_build
SELECT song_decade,
       CASE WHEN c.song_id IS NULL THEN 'orphan'
            WHEN s.song_id IS NULL THEN 'pending'
            WHEN lyrics IS NULL THEN 'no_text'
            WHEN lyrics = 'song not found' THEN 'not_found'
            WHEN len(string_split(lyrics, ' ')) >= 1000 THEN 'too_long'
            ELSE 'usable' END AS status,
       count(*) AS n_songs
FROM song_catalog_build c FULL JOIN stored_lyrics s ON c.song_id = s.song_id
GROUP BY ALL
