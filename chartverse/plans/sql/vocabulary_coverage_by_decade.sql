-- Per decade, the sung words by what becomes of them.
-- uses: song_catalog_build, prepared_words, similar_word_replacements
SELECT song_decade, count(*) AS n_words, count(*) FILTER (outcome = 'kept') AS n_kept,
       count(*) FILTER (outcome = 'similar') AS n_similar, count(*) FILTER (outcome = 'no_match') AS n_no_match,
       (n_kept + n_similar) / n_words AS coverage
FROM song_catalog_build JOIN prepared_words USING (song_id) JOIN similar_word_replacements USING (word)
WHERE word NOT IN ('<l>', '<s>', '<e>')
GROUP BY song_decade
