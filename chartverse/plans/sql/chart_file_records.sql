-- The records of the weekly files after their header, typed, and whether each is valid.
WITH files AS (
    SELECT *, list_filter(
        regexp_extract_all(csv_text, '("([^"]|"")*("|$))?[^,\n]*(,("([^"]|"")*("|$))?[^,\n]*)*\n?'),
        lambda line: NOT regexp_full_match(line, '(\r?\n)?')) AS records
    FROM chart_files
    WHERE contains(file_path, 'CHARTS')
), cut AS (
    SELECT file_path, chart_id, modified_at, regexp_extract(
        regexp_replace(unnest(records[2:]), '\r?\n$', '') || ',',
        '^' || repeat('("(?:[^"]|"")*"|[^",]*),', 5) || '$',
        ['row_index', 'song', 'artist', 'place', 'day']) AS raw
    FROM files
), unquoted AS (
    SELECT *, list_transform(
        [raw.song, raw.artist, raw.place, raw.day],
        lambda field: nullif(if(field[1] = '"', replace(field[2:-2], '""', '"'), field), '')) AS fields
    FROM cut
)
SELECT file_path, chart_id, modified_at, fields[1] AS song, fields[2] AS artist,
       try_cast(regexp_extract(fields[3], '^\d{1,9}$') AS INT) AS chart_rank,
       try_cast(regexp_extract(fields[4], '^\d{4}-\d\d-\d\d$') AS DATE) AS chart_date,
       coalesce(chart_rank >= 0 AND year(chart_date) > 0, false) AS is_valid
FROM unquoted
