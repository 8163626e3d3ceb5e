-- Once all files have arrived, the table is the one that the batch job builds.
-- uses: chart_files_combine
SELECT * FROM chart_files_combine
