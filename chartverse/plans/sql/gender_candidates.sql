-- Per tagged artist, the genders that count: those of the corrections, or else those of the sheet.
WITH artists AS (
    SELECT regexp_replace(artist_strip, '^[\s\pZ\v\x1c-\x1f\x85]+|[\s\pZ\v\x1c-\x1f\x85]+$', '', 'g') AS artist,
           list_distinct(list(if(is_override, gender, NULL))) AS corrections,
           list_distinct(list(if(is_override, NULL, gender))) AS sheet
    FROM artist_tags
    WHERE artist_strip IS NOT NULL
    GROUP BY artist
)
SELECT artist AS artist_strip, len(corrections) > 0 AS corrected, if(corrected, corrections, sheet) AS genders
FROM artists
