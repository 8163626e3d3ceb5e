-- The lines within the limits of all three levels.
-- uses: lyric_lines
SELECT * FROM lyric_lines
QUALIFY count(DISTINCT section_num) OVER (PARTITION BY song_id) < 20
    AND count(*) OVER (PARTITION BY song_id, section_num) < 50
    AND len(string_split(line_lyrics, ' ')) < 100
