-- Which token follows each two tokens.
-- uses: token_contexts
SELECT earlier_token AS first_token, context_token AS second_token, token, count(*) AS n,
       n / sum(n) OVER (PARTITION BY earlier_token, context_token) AS share
FROM token_contexts
WHERE earlier_token IS NOT NULL
GROUP BY earlier_token, context_token, token
