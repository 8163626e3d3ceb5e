-- Every word's best kept word among its 100 nearest neighbours.
-- uses: corpus_vocabulary, word_directions
WITH nearest AS (
    SELECT q.word,
           min_by(v.word, (-round(list_dot_product(q.direction, v.direction) / (q.norm * v.norm), 9), v.word), 100)
               AS neighbors
    FROM word_directions q JOIN word_directions v ON q.word <> v.word
    WHERE q.word IN (SELECT word FROM corpus_vocabulary WHERE NOT kept)
    GROUP BY q.word
), matches AS (
    SELECT word, min_by(neighbor, place) AS neighbor, min(place)::INT AS neighbor_rank
    FROM (SELECT word, unnest(neighbors) AS neighbor, generate_subscripts(neighbors, 1) AS place FROM nearest)
    WHERE neighbor IN (SELECT word FROM corpus_vocabulary WHERE kept)
    GROUP BY word
)
SELECT word, if(kept, word, coalesce(neighbor, 'no match')) AS replacement,
       CASE WHEN kept THEN 'kept' WHEN neighbor IS NULL THEN 'no_match' ELSE 'similar' END AS outcome,
       neighbor_rank
FROM corpus_vocabulary LEFT JOIN matches USING (word)
