-- Twenty EM steps on the mixing weight, with the held-out loss at each.
-- uses: held_out_pairs
WITH RECURSIVE weights AS (
    SELECT 0 AS round_num, 0.9::DOUBLE AS mix_weight
    UNION ALL
    SELECT round_num + 1, avg(mix_weight * seen / (mix_weight * seen + (1 - mix_weight) * unigram))
    FROM weights JOIN held_out_pairs ON seen IS NOT NULL AND round_num < 20
    GROUP BY round_num
)
SELECT round_num, mix_weight, avg(-ln(mix_weight * seen + (1 - mix_weight) * unigram)) AS loss
FROM weights JOIN held_out_pairs ON seen IS NOT NULL
GROUP BY ALL
