-- Token ids by falling frequency.
SELECT token, count(*) AS n, (row_number() OVER (ORDER BY n DESC, token) - 1)::INT AS token_id
FROM song_tokens
WHERE token IS NOT NULL
GROUP BY token
