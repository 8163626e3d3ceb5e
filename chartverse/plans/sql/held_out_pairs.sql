-- Every pair occurrence with both parts of its probability, counted over the other decades.
-- uses: token_contexts
WITH others AS (
    SELECT d.song_decade, context_token, token
    FROM (SELECT DISTINCT song_decade FROM token_contexts) d
    JOIN token_contexts t ON t.song_decade <> d.song_decade
)
SELECT song_decade, coalesce(pair_n, 0) / context_n AS seen,
       (coalesce(token_n, 0) + 1) / (coalesce(total, 0) + (SELECT count(DISTINCT token) FROM song_tokens)) AS unigram
FROM token_contexts
LEFT JOIN (SELECT *, count(*) AS pair_n FROM others GROUP BY ALL) USING (song_decade, context_token, token)
LEFT JOIN (SELECT song_decade, context_token, count(*) AS context_n FROM others GROUP BY ALL)
    USING (song_decade, context_token)
LEFT JOIN (SELECT song_decade, token, count(*) AS token_n FROM others GROUP BY ALL) USING (song_decade, token)
LEFT JOIN (SELECT song_decade, count(*) AS total FROM others GROUP BY ALL) USING (song_decade)
WHERE context_token IS NOT NULL
