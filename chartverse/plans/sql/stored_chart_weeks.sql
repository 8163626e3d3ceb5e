-- The files that are named after a real day.
WITH dated AS (
    SELECT file_path, chart_id,
           try_cast(regexp_extract(file_path, '(^|/)CHARTS_(\d{4}-\d\d-\d\d)\.csv$', 2) AS DATE) AS chart_date
    FROM chart_files
)
SELECT * FROM dated WHERE year(chart_date) > 0
