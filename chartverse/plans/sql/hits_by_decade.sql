-- Songs per artist and decade of debut.
-- uses: song_catalog_build
SELECT song_decade, artist_strip, count(*) AS num_hits FROM song_catalog_build GROUP BY ALL
