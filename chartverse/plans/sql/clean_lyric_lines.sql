-- The lines made only of plain letters, digits, spaces and markers.
-- uses: lyric_lines
SELECT * FROM lyric_lines WHERE regexp_full_match(line_lyrics, '[a-z0-9 <>]*')
