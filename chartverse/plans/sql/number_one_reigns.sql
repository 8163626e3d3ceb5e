-- The weeks from each change at number one up to the next.
-- uses: weekly_leaders, number_one_changes
WITH starts AS (
    SELECT *, row_number() OVER history::INT AS reign_num, lead(chart_date) OVER history AS next_change
    FROM number_one_changes
    WINDOW history AS (PARTITION BY chart_id ORDER BY chart_date)
)
SELECT s.chart_id, reign_num, s.title, s.artist_strip,
       min(w.chart_date) AS start_date, max(w.chart_date) AS end_date, count(*) AS n_weeks
FROM starts s
JOIN weekly_leaders w
  ON w.chart_id = s.chart_id AND w.chart_date >= s.chart_date
 AND (next_change IS NULL OR w.chart_date < next_change)
GROUP BY ALL
