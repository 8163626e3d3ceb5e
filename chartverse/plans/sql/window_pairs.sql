-- Every position of every batch window, as its input and target token.
-- uses: lane_batches, frequency_vocabulary
SELECT batch_num, lane, place, c.token AS context_token, t.token
FROM (SELECT batch_num, lane, generate_subscripts(x, 1) AS place, unnest(x) AS x_id, unnest(y) AS y_id
      FROM lane_batches)
JOIN frequency_vocabulary c ON c.token_id = x_id
JOIN frequency_vocabulary t ON t.token_id = y_id
