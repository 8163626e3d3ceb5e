-- Token frequencies with one added to every count.
-- uses: frequency_vocabulary
SELECT token, (n + 1) / sum(n + 1) OVER () AS unigram FROM frequency_vocabulary
