-- Each song as a list of token ids.
-- uses: frequency_vocabulary
SELECT song_id, coalesce(list(token_id ORDER BY token_num) FILTER (token IS NOT NULL), []) AS token_ids
FROM song_tokens LEFT JOIN frequency_vocabulary USING (token)
GROUP BY song_id
