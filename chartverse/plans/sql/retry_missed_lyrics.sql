-- The backfilled lyrics, with each miss replaced by the answer whose names are closest, from comparing all pairs.
-- uses: lyrics_backfill, song_catalog_build, named_lyric_hits
WITH named AS (
    SELECT song_id, NULL AS hit_id, title, artist_strip
    FROM song_catalog_build JOIN lyrics_backfill USING (song_id) WHERE lyrics = 'song not found'
    UNION ALL
    SELECT NULL, hit_id, title, artist_strip FROM named_lyric_hits WHERE found
), reduced AS (
    SELECT song_id, hit_id, title, part,
           regexp_replace([title, artist_strip][part], '\([^)]*\)|[^\pL\p{Nd}]', '', 'g') AS name
    FROM named, range(1, 3) AS parts(part)
), compared AS (
    -- levenshtein counts bytes, so a pair's wide letters become characters that a reduced name never has.
    SELECT song.song_id, song.title, hit.hit_id, greatest(length(song.name), length(hit.name)) AS longer,
           list_aggregate(list_sort(list_distinct(regexp_extract_all(song.name || hit.name || 'é', '[^ -~]'))),
                          'string_agg', '') AS wide,
           'ABCDEFGHIJKLMNOPQRSTUVWXYZ!"#$%&()*+,-./:;<=>?@[]^_`{|}~' AS narrow,
           levenshtein(translate(song.name, wide, narrow), translate(hit.name, wide, narrow)) AS edits
    FROM reduced AS song JOIN reduced AS hit USING (part)
    WHERE song.hit_id IS NULL AND hit.song_id IS NULL AND song.name <> ''
      AND 5 * abs(length(song.name) - length(hit.name)) <= greatest(length(song.name), length(hit.name))
), candidates AS (
    SELECT song_id, hit_id, sum(edits)::INT AS distance
    FROM compared WHERE 5 * edits <= longer GROUP BY song_id, title, hit_id HAVING count(*) = 2
), winners AS (
    SELECT song_id, hit_id, distance, lyrics FROM candidates JOIN named_lyric_hits USING (hit_id)
    QUALIFY row_number() OVER (PARTITION BY song_id ORDER BY distance, fetched_at, hit_id) = 1
)
SELECT song_id, coalesce(winners.lyrics, lyrics_backfill.lyrics) AS lyrics, hit_id, distance
FROM lyrics_backfill LEFT JOIN winners USING (song_id)
