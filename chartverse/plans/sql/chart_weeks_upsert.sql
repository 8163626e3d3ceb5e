-- The loaded chart rows, with each week that has a file replaced by its newest file.
-- uses: normalized_charts, chart_files_combine
SELECT chart_id, chart_date, chart_rank, title, artist, artist_strip
FROM chart_files_combine JOIN chart_files USING (file_path, chart_id)
QUALIFY rank() OVER (PARTITION BY chart_id, chart_date ORDER BY modified_at DESC, file_path DESC) = 1
UNION ALL
SELECT * FROM normalized_charts ANTI JOIN chart_files_combine USING (chart_id, chart_date)
