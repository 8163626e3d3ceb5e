-- The token stream in batches of 16 lanes and windows of 200.
-- uses: token_stream
WITH placed AS (
    SELECT stream_pos, token_id, lead(token_id) OVER (ORDER BY stream_pos) AS next_id,
           stream_pos // 200 AS window_num, (count(*) OVER () - 1) // 3200 AS n_batches
    FROM token_stream
)
SELECT window_num % n_batches AS batch_num, (window_num // n_batches)::INT AS lane, window_num * 200 AS start_pos,
       list(token_id ORDER BY stream_pos) AS x, list(next_id ORDER BY stream_pos) AS y
FROM placed
WHERE window_num < 16 * n_batches
GROUP BY window_num, n_batches
