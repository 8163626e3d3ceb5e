-- Sections cut at every line marker.
-- uses: lyric_sections
SELECT song_id, section_num, (generate_subscripts(pieces, 1) - 1)::INT AS line_num,
       trim(unnest(pieces)) AS line_lyrics
FROM (SELECT song_id, section_num, string_split(section_lyrics, '<l>') AS pieces FROM lyric_sections)
