-- The top artists without a usable gender.
-- uses: top_artists_by_decade, artist_genders
SELECT artist_strip, if(status = 'conflict', 'conflict', 'untagged') AS reason,
       count(*) AS n_decades, sum(num_hits)::BIGINT AS num_hits, min(artist_rank) AS best_rank
FROM top_artists_by_decade LEFT JOIN artist_genders USING (artist_strip)
WHERE gender IS NULL
GROUP BY ALL
