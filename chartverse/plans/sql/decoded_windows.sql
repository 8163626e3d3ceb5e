-- Batch windows as text.
-- uses: window_pairs
SELECT batch_num, lane, string_agg(context_token, ' ' ORDER BY place) AS x_text, max_by(token, place) AS next_token
FROM window_pairs
GROUP BY ALL
