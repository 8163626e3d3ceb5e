-- Once all rows have arrived, the catalog is the one that the batch job builds.
-- uses: song_catalog_build
SELECT * FROM song_catalog_build
