-- Every song's mixture of the stored topics after ten EM steps from equal proportions.
-- uses: bag_of_words, topic_term_shares
WITH RECURSIVE evidence AS (
    SELECT song_id, token, n, topic_id, share FROM bag_of_words JOIN topic_term_shares ON term = token
), cells AS (
    SELECT song_id, unnest((SELECT list(DISTINCT topic_id) FROM topic_terms)) AS topic_id
    FROM (SELECT DISTINCT song_id FROM evidence)
), steps AS (
    SELECT 0 AS step, song_id, topic_id, 1 / count(*) OVER (PARTITION BY song_id) AS proportion FROM cells
    UNION ALL
    SELECT step + 1, song_id, topic_id, sum(credit) / sum(sum(credit)) OVER (PARTITION BY song_id)
    FROM (SELECT step, song_id, topic_id,
                 n * proportion * share / sum(proportion * share) OVER (PARTITION BY song_id, token) AS credit
          FROM steps JOIN evidence USING (song_id, topic_id)
          WHERE step < 10)
    GROUP BY step, song_id, topic_id
)
SELECT song_id, topic_id, coalesce(proportion, 0) AS proportion
FROM cells LEFT JOIN (SELECT * FROM steps WHERE step = 10) USING (song_id, topic_id)
