-- The catalog of the loaded rows and the weekly files together, compared with that of the former.
-- uses: normalized_charts, chart_files_combine, song_catalog_build
WITH merged AS (
    SELECT title, artist_strip, title || '-' || artist_strip AS song_id,
           min(chart_date) AS first_date, max(chart_date) AS last_date, min(chart_rank) AS min_rank,
           year(first_date)::INT AS song_year, song_year // 10 * 10 AS song_decade
    FROM (SELECT * FROM normalized_charts UNION ALL BY NAME SELECT * FROM chart_files_combine)
    WHERE title IS NOT NULL AND artist_strip NOT IN ('new', 're-entry')
    GROUP BY title, artist_strip
)
SELECT m.*,
       CASE WHEN s.song_id IS NULL THEN 'inserted'
            WHEN (m.first_date, m.last_date, m.min_rank) = (s.first_date, s.last_date, s.min_rank)
                THEN 'unchanged'
            ELSE 'updated' END AS change_kind
FROM merged m LEFT JOIN song_catalog_build s USING (title, artist_strip)
