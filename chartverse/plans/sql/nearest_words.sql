-- For every token, the 100 nearest of all other words, by comparing it with each.
-- uses: word_directions
WITH compared AS (
    SELECT q.word, v.word AS neighbor, list_dot_product(q.direction, v.direction) / (q.norm * v.norm) AS cosine
    FROM word_directions q JOIN word_directions v ON q.word <> v.word
    WHERE q.word IN (SELECT token FROM song_tokens)
)
SELECT word, row_number() OVER (PARTITION BY word ORDER BY round(cosine, 9) DESC, neighbor)::INT AS neighbor_rank,
       neighbor, cosine
FROM compared
QUALIFY neighbor_rank <= 100
