-- The mean proportion of every named topic by decade and gender.
-- uses: song_topic_inference
WITH songs AS (
    SELECT song_id, song_decade, gender FROM song_tokens
    QUALIFY token_num = min(token_num) OVER (PARTITION BY song_id)
)
SELECT song_decade, gender, topic_label, count(*) AS n_songs, avg(proportion) AS mean_proportion
FROM song_topic_inference JOIN songs USING (song_id) JOIN topic_labels USING (topic_id)
GROUP BY ALL
