-- Prepared lyrics cut at every section marker.
-- uses: prepared_lyrics
SELECT song_id, (generate_subscripts(pieces, 1) - 1)::INT AS section_num,
       trim(unnest(pieces)) AS section_lyrics
FROM (SELECT song_id, string_split(prepped, '<s>') AS pieces FROM prepared_lyrics)
