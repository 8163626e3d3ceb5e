-- The keys that would multiply rows in a join.
-- uses: gender_candidates, song_catalog_build, named_lyric_hits
SELECT 'artist_gender' AS check_name, artist_strip AS key_value, len(genders) AS n_values
FROM gender_candidates WHERE len(genders) > 1
UNION ALL
SELECT 'song_id', song_id, count(*) AS n FROM song_catalog_build GROUP BY song_id HAVING n > 1
UNION ALL
SELECT 'lyric_hit', song_id, count(DISTINCT hit_id) AS n
FROM song_catalog_build JOIN named_lyric_hits USING (title, artist_strip)
WHERE found GROUP BY song_id HAVING n > 1
