-- Per chart week, the signs of a bad scrape or a double load.
-- uses: normalized_charts
WITH ranks AS (
    SELECT chart_id, chart_date, chart_rank, count(*) AS n,
           count(DISTINCT {'title': title, 'artist': artist_strip}) AS n_songs,
           count(*) FILTER (artist_strip IN ('new', 're-entry')) AS badges,
           count(*) FILTER (title IS NULL OR artist IS NULL) AS blanks
    FROM normalized_charts
    GROUP BY ALL
)
SELECT chart_id, chart_date, sum(n)::BIGINT AS n_rows, max(chart_rank) AS max_rank,
       greatest(max(chart_rank), 0) - count(*) FILTER (chart_rank >= 1) AS missing_ranks,
       count(*) FILTER (n > 1) AS repeated_ranks,
       count(*) FILTER (n_songs > 1) AS conflicting_ranks,
       sum(badges)::BIGINT AS badge_rows, sum(blanks)::BIGINT AS null_rows
FROM ranks
GROUP BY chart_id, chart_date
