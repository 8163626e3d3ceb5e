-- A round trip changes nothing.
SELECT song_id, lyrics FROM stored_lyrics
