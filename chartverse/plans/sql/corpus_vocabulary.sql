-- All words by frequency. The markers and the 997 commonest others are kept.
-- uses: prepared_words
SELECT word, count(*) AS n, row_number() OVER (ORDER BY n DESC, word) AS word_rank,
       row_number() OVER (PARTITION BY word IN ('<l>', '<s>', '<e>') ORDER BY n DESC, word) <= 997 AS kept
FROM prepared_words
GROUP BY word
