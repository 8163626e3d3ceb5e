-- Lines cut at every space.
-- uses: lyric_lines
SELECT song_id, section_num, line_num, (generate_subscripts(pieces, 1) - 1)::INT AS token_num,
       unnest(pieces) AS token
FROM (SELECT *, string_split(line_lyrics, ' ') AS pieces FROM lyric_lines)
