-- Each chart's succession of number ones.
-- uses: weekly_leaders
SELECT chart_id, chart_date, title, artist, artist_strip FROM weekly_leaders WHERE is_change
