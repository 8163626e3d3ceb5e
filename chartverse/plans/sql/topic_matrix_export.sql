-- Every term's weight in every topic, null where it has none.
WITH cells AS (
    SELECT term, unnest((SELECT list(DISTINCT topic_id) FROM topic_terms)) AS topic_id
    FROM (SELECT DISTINCT term FROM topic_terms)
)
SELECT term AS term_str, list(weight ORDER BY topic_id) AS weights
FROM cells LEFT JOIN topic_terms USING (term, topic_id)
GROUP BY term
