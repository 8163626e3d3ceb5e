-- The state of every file in the chart folders.
-- uses: chart_file_records
WITH counts AS (
    SELECT file_path, chart_id,
           count(*) FILTER (is_valid) AS n_valid, count(*) FILTER (NOT is_valid) AS n_invalid
    FROM chart_files LEFT JOIN chart_file_records USING (file_path, chart_id)
    GROUP BY ALL
)
SELECT file_path, chart_id,
       CASE WHEN NOT contains(file_path, 'CHARTS') THEN 'ignored'
            WHEN n_valid + n_invalid = 0 THEN 'empty'
            WHEN n_invalid > 0 THEN 'damaged'
            ELSE 'ok' END AS status,
       n_valid, n_invalid
FROM counts
