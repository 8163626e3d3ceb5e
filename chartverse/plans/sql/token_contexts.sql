-- Every non-null token with the two before it in its song, and the decade on the song's first row.
SELECT song_id, song_decade, lag(token, 2) OVER song AS earlier_token, lag(token) OVER song AS context_token, token
FROM (SELECT song_id, token_num, token, min_by(song_decade, token_num) OVER (PARTITION BY song_id) AS song_decade
      FROM song_tokens)
WHERE token IS NOT NULL
WINDOW song AS (PARTITION BY song_id ORDER BY token_num)
