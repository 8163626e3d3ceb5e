-- Each language's 2,000 most cohesive phrases, from the counts of all phrases of up to five words.
WITH pieces AS (
    SELECT lang, regexp_extract_all(piece, '[^\x20\x09]+') AS words
    FROM (
        SELECT coalesce(lang, 'und') AS lang,
               unnest(regexp_split_to_array(
                   translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[.,;:!?\x0A-\x0D]'
               )) AS piece
        FROM documents
    )
), totals AS (
    SELECT lang, sum(len(words))::BIGINT AS n FROM pieces GROUP BY lang
), frequent AS (
    SELECT lang, words, count(*) AS f
    FROM (
        SELECT lang, unnest(list_transform(range(1, len(words) - size + 2), lambda i: words[i:i + size - 1])) AS words
        FROM pieces, range(1, 6) AS sizes(size)
    )
    GROUP BY ALL HAVING count(*) >= 100
), cuts AS (
    SELECT whole.lang, whole.words, whole.f AS a, head.f AS l, rest.f AS r, n,
           (1000::HUGEINT * whole.f * n // (head.f::HUGEINT * rest.f))::BIGINT AS score
    FROM (SELECT *, unnest(range(1, len(words))) AS k FROM frequent) AS whole
    JOIN frequent AS head ON head.lang = whole.lang AND head.words = whole.words[:k]
    JOIN frequent AS rest ON rest.lang = whole.lang AND rest.words = whole.words[k + 1:]
    JOIN totals ON totals.lang = whole.lang
    QUALIFY row_number() OVER (PARTITION BY whole.lang, whole.words ORDER BY score, k) = 1
), candidates AS (
    SELECT * EXCLUDE (words), array_to_string(words, ' ') AS phrase FROM cuts
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank, phrase, a, l, r, n, score
FROM candidates AS shorter
WHERE NOT EXISTS (
    SELECT 1 FROM candidates AS longer
    WHERE longer.lang = shorter.lang AND longer.phrase <> shorter.phrase AND longer.a >= shorter.a
      AND contains(' ' || longer.phrase || ' ', ' ' || shorter.phrase || ' ')
)
QUALIFY rank <= 2000
