-- The size of the token table by decade and gender, with subtotals.
-- uses: content_tables_build
SELECT CASE grouping(song_decade, gender) WHEN 0 THEN 'decade_gender' WHEN 1 THEN 'decade' ELSE 'all' END
           AS level_name,
       song_decade, gender,
       count(DISTINCT (title, artist_strip)) AS n_songs,
       count(DISTINCT (title, artist_strip, section_num)) AS n_sections,
       count(DISTINCT (title, artist_strip, section_num, line_num)) AS n_lines,
       count(token) FILTER (token NOT IN ('', '<e>')) AS n_words,
       count(DISTINCT token) FILTER (token NOT IN ('', '<e>')) AS n_distinct_words
FROM content_tables_build
GROUP BY ROLLUP (song_decade, gender)
