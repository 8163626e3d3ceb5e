-- The smoothed probability of every pair that occurs.
-- uses: token_contexts, token_unigrams
SELECT context_token, token, count(*) AS n,
       0.9::DOUBLE * n / sum(n) OVER (PARTITION BY context_token) + 0.1 * unigram AS prob
FROM token_contexts JOIN token_unigrams USING (token)
WHERE context_token IS NOT NULL
GROUP BY context_token, token, unigram
