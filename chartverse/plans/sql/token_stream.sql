-- All tokens numbered in the order of song id and position.
-- uses: frequency_vocabulary
SELECT row_number() OVER (ORDER BY song_id, token_num) - 1 AS stream_pos, song_id, token_num, token_id
FROM song_tokens JOIN frequency_vocabulary USING (token)
