-- The model's cross-entropy per batch and over all batches.
-- uses: window_pairs, next_token_model, token_unigrams
WITH scored AS (
    SELECT batch_num,
           coalesce(prob, unigram * if(context_token IN (SELECT context_token FROM next_token_model), 0.1, 1)) AS p
    FROM window_pairs JOIN token_unigrams USING (token) LEFT JOIN next_token_model USING (context_token, token)
)
SELECT batch_num, avg(-ln(p)) AS loss, avg(loss) OVER () AS mean_loss FROM scored GROUP BY batch_num
