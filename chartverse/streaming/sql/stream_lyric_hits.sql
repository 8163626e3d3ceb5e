-- The earliest found text per title and artist.
-- uses: named_lyric_hits
SELECT title, artist_strip AS artist, if(found, hit_id, NULL) AS hit_id, lyrics
FROM named_lyric_hits h
QUALIFY row_number() OVER (PARTITION BY title, artist_strip ORDER BY found DESC, fetched_at, h.hit_id) = 1
