-- The 200 artists with the most songs in each decade.
-- uses: hits_by_decade
SELECT *, row_number() OVER (PARTITION BY song_decade ORDER BY num_hits DESC, artist_strip)::INT AS artist_rank
FROM hits_by_decade
QUALIFY artist_rank <= 200
