-- The ten commonest words of every decade, gender and artist.
WITH levels AS (
    SELECT unnest(['decade', 'gender', 'artist']) AS level_name,
           unnest([song_decade::VARCHAR, gender, artist_strip]) AS level_value, token
    FROM song_tokens
    WHERE token NOT IN ('<l>', '<s>', '<e>', 'replace')
)
SELECT level_name, level_value,
       row_number() OVER (PARTITION BY level_name, level_value ORDER BY count(*) DESC, token)::INT AS word_rank,
       token, count(*) AS n, n / sum(n) OVER (PARTITION BY level_name, level_value) AS share
FROM levels
WHERE level_value IS NOT NULL
GROUP BY level_name, level_value, token
QUALIFY word_rank <= 10
