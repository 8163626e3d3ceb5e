-- The valid records of all weekly files, normalised.
-- uses: chart_file_records
SELECT file_path, chart_id, chart_date, chart_rank, lower(song) AS title, artist,
       lower(artist).split_part(' x ', 1).split_part('featuring', 1)
           .split_part(' duet ', 1).split_part(' with ', 1)
           .regexp_replace('^[\s\pZ\v\x1c-\x1f\x85]+|[\s\pZ\v\x1c-\x1f\x85]+$', '', 'g')
           .replace(chr(10), '') AS artist_strip
FROM chart_file_records
WHERE is_valid
