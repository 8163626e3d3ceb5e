-- The stored lyrics, and the earliest found text or a miss for every pending id.
-- uses: pending_songs, named_lyric_hits
SELECT song_id, lyrics, false AS added FROM stored_lyrics
UNION ALL
SELECT song_id, coalesce(first(lyrics ORDER BY fetched_at NULLS LAST, hit_id), 'song not found'), true
FROM pending_songs LEFT JOIN (SELECT * FROM named_lyric_hits WHERE found) USING (title, artist_strip)
GROUP BY song_id
