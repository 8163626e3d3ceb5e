-- Every calendar week as of 2022-04-27, for every chart, that is not stored.
-- uses: stored_chart_weeks
SELECT chart_id, DATE '1958-12-27' + 7 * unnest(range(3305))::INT AS chart_date
FROM (SELECT chart_id FROM chart_pages
      UNION SELECT chart_id FROM chart_files
      UNION SELECT chart_id FROM chart_entries)
EXCEPT SELECT chart_id, chart_date FROM chart_entries
EXCEPT SELECT chart_id, chart_date FROM stored_chart_weeks
