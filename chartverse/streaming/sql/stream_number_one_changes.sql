-- Once all rows have arrived, the changes are those of the batch report.
-- uses: number_one_changes
SELECT * FROM number_one_changes
