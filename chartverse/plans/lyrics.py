"""Collect lyrics for the songs in the catalog."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from chartverse.functions.text import NOT_FOUND
from chartverse.operators import lyrics
from chartverse.operators.catalog import SONG_KEY_COLUMNS, distinct_songs
from chartverse.operators.fuzzy import CHARS_PER_EDIT
from chartverse.operators.joins import require_empty
from chartverse.operators.sizing import measure
from chartverse.plans.catalog import charted_songs
from chartverse.plans.charts import normalized_charts
from chartverse.scratch import materialize, new_folder
from chartverse.session import run_concurrently
from chartverse.sources.csv_tables import scan_csv, write_csv
from chartverse.sources.tables import SCHEMAS, read_table, table_path
from chartverse.sources.tracked import TrackedTable

__all__ = [
    "cleaned_lyric_hits",
    "lyrics_backfill",
    "lyrics_changes",
    "lyrics_completeness",
    "lyrics_csv_round_trip",
    "pending_songs",
    "retry_missed_lyrics",
]


def cleaned_lyric_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip section markers, page boilerplate and the header line from each search hit's lyrics."""
    hits = (
        read_table(spark, data_dir, "lyric_hits")
        .select("hit_id", "raw_text")
        .distinct()
    )
    return hits.select(
        "hit_id", lyrics.clean_hit_lyrics(col("raw_text")).alias("lyrics")
    )


def pending_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the catalog songs whose lyrics have not been looked up yet."""
    songs = distinct_songs(normalized_charts(spark, data_dir))
    return lyrics.songs_without_lyrics(
        songs, read_table(spark, data_dir, "stored_lyrics")
    )


def lyrics_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count catalog songs by decade and lyrics status to show gaps in coverage."""
    songs = lyrics.lyrics_status(
        charted_songs(spark, data_dir), read_table(spark, data_dir, "stored_lyrics")
    )
    return songs.groupBy("song_decade", "status").agg(count("*").alias("n_songs"))


def collected_lyrics(spark: SparkSession, out_dir: str) -> TrackedTable:
    """Return the table `lyrics_backfill` maintains under `out_dir`. Fuzzy matches record `hit_id` and `distance`."""
    schema = f"{SCHEMAS['stored_lyrics']}, added boolean"
    return TrackedTable(
        spark,
        f"{out_dir}/lyrics",
        schema,
        ["song_id"],
        notes="hit_id bigint, distance int",
    )


def append_lyrics(
    songs: DataFrame,
    hits: DataFrame,
    data_dir: str,
    out_dir: str,
    strict: bool = False,
    chars_per_edit: int = 0,
) -> TrackedTable:
    """Sync `collected_lyrics` with the stored lyrics, look up pending `songs`, and verify that none remain pending.

    If `chars_per_edit` is nonzero, all lookup misses are then retried with `fuzzy_lookup_lyrics`.
    """
    spark = songs.sparkSession
    table = collected_lyrics(spark, out_dir)

    def read_stored_lyrics(files: list[str]) -> DataFrame:
        return (
            spark.read.schema(SCHEMAS["stored_lyrics"])
            .parquet(*files)
            .withColumn("added", lit(False))
        )

    song_keys, _ = run_concurrently(
        spark,
        lambda: materialize(songs.select(*SONG_KEY_COLUMNS, "song_id")),
        lambda: table.follow(table_path(data_dir, "stored_lyrics"), read_stored_lyrics),
    )
    pending = measure(lyrics.songs_without_lyrics(song_keys, table.store.known_keys()))
    if strict:
        require_empty(
            lyrics.ambiguous_hits(pending, hits),
            "A song must have at most one search answer",
        )
    if pending.n_rows:
        table.insert(lyrics.lookup_lyrics(pending, hits).withColumn("added", lit(True)))
        still_pending = lyrics.songs_without_lyrics(
            pending.frame, table.store.known_keys()
        )
        require_empty(still_pending, "No song may still be pending")
    if chars_per_edit:
        _fuzzy_match_misses(table, song_keys, hits, chars_per_edit)
    return table


def _fuzzy_match_misses(
    table: TrackedTable, songs: DataFrame, hits: DataFrame, chars_per_edit: int
) -> None:
    misses = table.read("hit_id").filter(col("lyrics") == NOT_FOUND)
    misses = measure(misses.select("song_id", "added", col("hit_id").alias("tried")))
    if misses.n_rows:
        matches = lyrics.fuzzy_lookup_lyrics(
            songs.join(misses.among_many(), "song_id", "left_semi"),
            hits,
            chars_per_edit,
        )
        # A hit can itself be a "not found" response, so skip hits already applied to avoid rewriting the row.
        updates = measure(
            matches.join(misses.among_many(), "song_id").filter("NOT hit_id <=> tried")
        )
        if updates.n_rows:
            table.update(updates.frame)


def lyrics_backfill(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    strict: bool = False,
    tolerant: bool = False,
) -> DataFrame:
    """Look up and clean the lyrics of catalog songs that are not yet stored, and append them to `lyrics`.

    Each run first upserts new or changed stored lyrics, overwriting lookup results from earlier runs.
    Lookup misses are also appended, and are retried (see `retry_missed_lyrics`) only if `tolerant` is set.
    If a song has multiple search hits, the earliest is used; with `strict`, the job fails instead.
    """
    out_dir = out_dir or new_folder(spark, "lyrics_backfill")
    hits = read_table(spark, data_dir, "lyric_hits")
    songs = distinct_songs(normalized_charts(spark, data_dir))
    return append_lyrics(
        songs, hits, data_dir, out_dir, strict, CHARS_PER_EDIT if tolerant else 0
    ).read()


def retry_misses_with_hits(
    hits: DataFrame, data_dir: str, out_dir: str, chars_per_edit: int = CHARS_PER_EDIT
) -> DataFrame:
    """Run the `retry_missed_lyrics` logic against the given search hits."""
    songs = distinct_songs(normalized_charts(hits.sparkSession, data_dir))
    table = append_lyrics(songs, hits, data_dir, out_dir, chars_per_edit=chars_per_edit)
    return table.read("hit_id", "distance").drop("added")


def retry_missed_lyrics(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    chars_per_edit: int = CHARS_PER_EDIT,
) -> DataFrame:
    """Run `lyrics_backfill`, then retry all lookup misses with fuzzy matching on title and artist.

    Matching ignores case, punctuation and text in parentheses, and allows one edit per `chars_per_edit` characters
    in each name. The retry only updates misses in `lyrics`, recording the `hit_id` and `distance` of each match.
    """
    out_dir = out_dir or new_folder(spark, "retry_missed_lyrics")
    return retry_misses_with_hits(
        read_table(spark, data_dir, "lyric_hits"), data_dir, out_dir, chars_per_edit
    )


def lyrics_changes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, *, since: int = 0
) -> DataFrame:
    """Run `retry_missed_lyrics` and return the rows of `lyrics` inserted or updated after version `since`.

    Version 0 contains the stored lyrics from the first run. To read incrementally, a downstream job should record
    the highest `version` it received and pass it as `since` on its next run.
    """
    out_dir = out_dir or new_folder(spark, "lyrics_changes")
    retry_missed_lyrics(spark, data_dir, out_dir)
    return collected_lyrics(spark, out_dir).changes_since(since)


def lyrics_csv_round_trip(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the stored lyrics to `lyrics_csv` and read them back. The round trip is lossless."""
    path = f"{out_dir or new_folder(spark, 'lyrics_csv_round_trip')}/lyrics_csv"
    write_csv(read_table(spark, data_dir, "stored_lyrics"), path)
    return scan_csv(spark, path, SCHEMAS["stored_lyrics"])
