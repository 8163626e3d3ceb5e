-- Each search answer without section marks, share counter and heading line.
WITH unmarked AS (
    SELECT DISTINCT hit_id,
           regexp_replace(regexp_replace(raw_text, '\[[^\]]*\]', '', 'g'), '[0-9]+Embed', '', 'g') AS body
    FROM lyric_hits
)
SELECT hit_id,
       CASE WHEN body IS NULL THEN 'song not found'
            WHEN contains(body, chr(10)) THEN body[instr(body, chr(10)) + 1:]
            ELSE '' END AS lyrics
FROM unmarked
