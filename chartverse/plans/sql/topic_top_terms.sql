-- The ten weightiest terms of every topic, with its names.
-- uses: topic_term_shares
SELECT topic_id, row_number() OVER (PARTITION BY topic_id ORDER BY weight DESC, term)::INT AS term_rank,
       term, share, coalesce(names, []) AS label_list
FROM topic_term_shares
LEFT JOIN (SELECT topic_id, list(topic_label ORDER BY topic_label) AS names FROM topic_labels GROUP BY ALL)
    USING (topic_id)
QUALIFY term_rank <= 10
