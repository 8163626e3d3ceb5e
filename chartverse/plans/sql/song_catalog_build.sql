-- One row per song, with its chart span, peak, decade and gender.
-- uses: normalized_charts, artist_genders
SELECT title, artist_strip, title || '-' || artist_strip AS song_id,
       min(chart_date) AS first_date, max(chart_date) AS last_date, min(chart_rank) AS min_rank,
       year(first_date)::INT AS song_year, song_year // 10 * 10 AS song_decade, gender
FROM normalized_charts LEFT JOIN artist_genders USING (artist_strip)
WHERE title IS NOT NULL AND artist_strip NOT IN ('new', 're-entry')
GROUP BY title, artist_strip, gender
