-- Usable lyrics, normalised and with markers.
WITH plain AS (
    SELECT song_id, len(string_split(lyrics, ' '))::INT AS n_pieces,
           lower(regexp_replace(lyrics, '[[:punct:]]', '', 'g')) AS body
    FROM stored_lyrics
    WHERE lyrics <> 'song not found' AND n_pieces < 1000
)
SELECT song_id, n_pieces,
       trim(regexp_replace(
           replace(replace(replace(body, chr(10) || chr(10), ' <s> '), chr(10), ' <l> '), 'embed', ' <e>'),
           '[\s\pZ\v\x1c-\x1f\x85]+', ' ', 'g')) AS prepped
FROM plain
