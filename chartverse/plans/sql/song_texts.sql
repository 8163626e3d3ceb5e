-- Each song's tokens as one text.
SELECT song_id, coalesce(string_agg(token, ' ' ORDER BY token_num), '') AS lyrics, count(token) AS n_tokens
FROM song_tokens
GROUP BY song_id
