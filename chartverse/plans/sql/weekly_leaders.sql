-- Each week's number one, and whether its title differs from the one before.
WITH chosen AS (
    SELECT chart_id, chart_date, lower(song) AS title, artist
    FROM chart_entries
    WHERE chart_rank = 1
    QUALIFY row_number() OVER (
        PARTITION BY chart_id, chart_date ORDER BY loaded_at DESC, title NULLS LAST, artist NULLS LAST) = 1
)
SELECT *,
       lower(artist).split_part(' x ', 1).split_part('featuring', 1)
           .split_part(' duet ', 1).split_part(' with ', 1)
           .regexp_replace('^[\s\pZ\v\x1c-\x1f\x85]+|[\s\pZ\v\x1c-\x1f\x85]+$', '', 'g')
           .replace(chr(10), '') AS artist_strip,
       coalesce(title <> lag(title) OVER (PARTITION BY chart_id ORDER BY chart_date), true) AS is_change
FROM chosen
