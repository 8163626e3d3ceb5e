-- Songs, artists and number ones per decade and gender.
-- uses: song_catalog_build
SELECT song_decade, gender, count(*) AS n_songs, count(DISTINCT artist_strip) AS n_artists,
       count(*) FILTER (min_rank = 1) AS n_number_ones,
       n_songs / sum(n_songs) OVER (PARTITION BY song_decade) AS share
FROM song_catalog_build
GROUP BY song_decade, gender
