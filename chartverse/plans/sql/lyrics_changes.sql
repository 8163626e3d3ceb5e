-- What a first run changes after taking over the stored lyrics: its lookups, if any, and then its rescues.
-- uses: lyrics_backfill, retry_missed_lyrics
SELECT song_id, retry_missed_lyrics.lyrics, added, if(added, 'inserted', 'updated') AS change_kind,
       (SELECT bool_or(added) FROM lyrics_backfill)::BIGINT + (hit_id IS NOT NULL)::BIGINT AS version
FROM lyrics_backfill JOIN retry_missed_lyrics USING (song_id)
WHERE added OR hit_id IS NOT NULL
