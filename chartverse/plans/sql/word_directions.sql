-- The word vectors that are not all zero, in double precision and with their length.
SELECT word, vector::DOUBLE[] AS direction, sqrt(list_dot_product(direction, direction)) AS norm
FROM word_vectors
WHERE norm > 0
