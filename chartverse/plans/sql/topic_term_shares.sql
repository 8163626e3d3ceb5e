-- Each term's share of its topic.
SELECT topic_id, term, weight, weight / sum(weight) OVER (PARTITION BY topic_id) AS share FROM topic_terms
