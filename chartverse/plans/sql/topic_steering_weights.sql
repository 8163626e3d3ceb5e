-- The square root of every named topic's weight for every token.
-- uses: frequency_vocabulary
WITH cells AS (
    SELECT token, token_id, unnest((SELECT list(topic_label) FROM topic_labels)) AS topic_label
    FROM frequency_vocabulary
)
SELECT topic_label, token, l.topic_id, token_id, coalesce(sqrt(weight), 0) AS steer_weight,
       weight IS NOT NULL AS has_weight
FROM cells JOIN topic_labels l USING (topic_label)
LEFT JOIN topic_terms t ON t.topic_id = l.topic_id AND term = token
