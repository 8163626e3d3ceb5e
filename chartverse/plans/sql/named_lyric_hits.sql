-- The distinct search answers that name a song, with names folded for comparison.
-- uses: cleaned_lyric_hits
SELECT DISTINCT
       regexp_replace(lower(title), '^[\s\pZ\v\x1c-\x1f\x85]+|[\s\pZ\v\x1c-\x1f\x85]+$', '', 'g') AS title,
       regexp_replace(lower(artist), '^[\s\pZ\v\x1c-\x1f\x85]+|[\s\pZ\v\x1c-\x1f\x85]+$', '', 'g') AS artist_strip,
       hit_id, fetched_at, raw_text IS NOT NULL AS found, lyrics
FROM lyric_hits JOIN cleaned_lyric_hits USING (hit_id)
WHERE title IS NOT NULL AND artist IS NOT NULL
