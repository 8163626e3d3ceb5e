-- Occurrences per song and token.
SELECT song_id, token, count(*) AS n FROM song_tokens WHERE token IS NOT NULL GROUP BY ALL
