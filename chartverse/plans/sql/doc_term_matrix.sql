-- Each song's token counts as a sparse row.
-- uses: bag_of_words, frequency_vocabulary
SELECT song_id, (SELECT count(*) FROM frequency_vocabulary)::INT AS n_terms,
       list(token_id ORDER BY token_id) AS token_ids, list(b.n ORDER BY token_id) AS token_counts
FROM bag_of_words b JOIN frequency_vocabulary USING (token)
GROUP BY song_id
