-- Each prompt's ten likeliest next tokens, by scoring the whole vocabulary.
-- uses: next_token_model, token_unigrams, topic_steering_weights
WITH candidates AS (
    SELECT prompt_id, start_token AS context_token, topic_label,
           coalesce(topic_label IN (SELECT topic_label FROM topic_steering_weights WHERE steer_weight > 0), false)
               AS steered,
           if(start_token IN (SELECT context_token FROM next_token_model), 0.1, 1) AS backoff,
           unnest((SELECT list(token) FROM token_unigrams)) AS token
    FROM prompts
), scored AS (
    SELECT prompt_id, steered, token, coalesce(prob, backoff * unigram) * if(steered, steer_weight, 1) AS mass,
           mass / sum(mass) OVER (PARTITION BY prompt_id) AS q
    FROM candidates JOIN token_unigrams USING (token)
    LEFT JOIN next_token_model USING (context_token, token)
    LEFT JOIN topic_steering_weights USING (topic_label, token)
)
SELECT prompt_id, row_number() OVER (PARTITION BY prompt_id ORDER BY round(q, 12) DESC, token)::INT AS token_rank,
       steered, token, q AS prob
FROM scored
WHERE q > 0
QUALIFY token_rank <= 10
