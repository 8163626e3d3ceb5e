-- Once all lyrics have arrived, the lines are those of the batch report.
-- uses: lyric_lines
SELECT * FROM lyric_lines
