-- Each decade's loss under the model of the other decades.
-- uses: held_out_pairs
SELECT song_decade, count(*) AS n_targets, count(*) FILTER (coalesce(seen, 0) = 0) AS n_unseen,
       avg(-ln(coalesce(0.9 * seen + 0.1 * unigram, unigram))) AS loss, avg(-ln(unigram)) AS baseline_loss
FROM held_out_pairs
GROUP BY song_decade
