-- The model tokens of the catalog's songs. Of songs that share an id, the first to chart gets them.
-- uses: song_catalog_build, model_tokens_build
WITH songs AS (
    SELECT * FROM song_catalog_build
    QUALIFY row_number() OVER (PARTITION BY song_id ORDER BY first_date, title) = 1
)
SELECT song_id, song_decade, song_year, gender, artist_strip, title, token_num, token
FROM songs JOIN model_tokens_build USING (song_id)
