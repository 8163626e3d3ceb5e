-- Token ids by first appearance.
WITH firsts AS (
    SELECT * FROM song_tokens
    WHERE token IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY token ORDER BY song_id, token_num) = 1
)
SELECT token, (row_number() OVER (ORDER BY song_id, token_num) - 1)::INT AS token_id,
       song_id AS first_song_id, token_num AS first_token_num
FROM firsts
