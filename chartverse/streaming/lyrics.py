"""Streaming jobs for lyric search results and stored lyrics."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from chartverse.operators import content, lyrics
from chartverse.operators.ordering import first_per_group
from chartverse.operators.vocabulary import word_and_song_counts
from chartverse.scratch import materialize, new_folder
from chartverse.session import run_concurrently
from chartverse.sources.stores import AppendTable, UpsertTable
from chartverse.sources.tables import SCHEMAS
from chartverse.streaming.ingest import FILES_PER_BATCH, ingest_incremental

__all__ = ["stream_content_tables", "stream_lyric_hits", "stream_vocabulary"]

_HIT_SCHEMA = "title string, artist string, hit_id bigint, lyrics string, fetched_at timestamp_ntz"
_CONTENT_TABLES = {
    "sections": "song_id string, section_num int, section_lyrics string",
    "lines": "song_id string, section_num int, line_num int, line_lyrics string",
    "tokens": "song_id string, section_num int, line_num int, token_num int, token string",
}


def _select_best_hits(answers: DataFrame) -> DataFrame:
    """Return the earliest search result with text for each song. Misses have a null `hit_id` and sort last."""
    return first_per_group(
        answers, ["title", "artist"], [col("hit_id").isNull(), "fetched_at", "hit_id"]
    )


def stream_lyric_hits(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Upsert cleaned text into `lyrics` by title and artist; quarantine hits missing either in `unnamed_hits`."""
    out_dir = out_dir or new_folder(spark, "stream_lyric_hits")
    lyrics_table = UpsertTable(
        spark, f"{out_dir}/lyrics", _HIT_SCHEMA, ["title", "artist"], _select_best_hits
    )
    quarantine = AppendTable(spark, f"{out_dir}/unnamed_hits", SCHEMAS["lyric_hits"])

    def process_batch(hits: DataFrame, batch_id: int) -> None:
        normalized = lyrics.normalize_hits(hits).withColumn(
            "hit_id", when(col("raw_text").isNotNull(), col("hit_id"))
        )
        cleaned = _select_best_hits(normalized).withColumn(
            "lyrics", lyrics.clean_hit_lyrics(col("raw_text"))
        )
        run_concurrently(
            spark,
            lambda: quarantine.append(
                hits.filter("title IS NULL OR artist IS NULL"), batch_id
            ),
            lambda: lyrics_table.merge(cleaned, batch_id),
        )

    ingest_incremental(
        spark, data_dir, "lyric_hits", out_dir, process_batch, files_per_batch
    )
    return lyrics_table.read().drop("fetched_at")


def stream_content_tables(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Append to the `sections`, `lines` and `tokens` tables as new lyrics arrive, and return the lines."""
    out_dir = out_dir or new_folder(spark, "stream_content_tables")
    tables = {
        name: AppendTable(spark, f"{out_dir}/{name}", schema)
        for name, schema in _CONTENT_TABLES.items()
    }

    def process_batch(songs: DataFrame, batch_id: int) -> None:
        levels = content.build_text_hierarchy(
            materialize(content.prepare_lyrics(songs).drop("lyrics"))
        )
        run_concurrently(
            spark,
            *(
                partial(tables[name].append, df, batch_id)
                for name, df in levels.items()
            ),
        )

    ingest_incremental(
        spark, data_dir, "stored_lyrics", out_dir, process_batch, files_per_batch
    )
    return tables["lines"].read()


def stream_vocabulary(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Maintain running occurrence and song counts per word in `word_counts` as new lyrics arrive."""
    out_dir = out_dir or new_folder(spark, "stream_vocabulary")

    def sum_counts(partial_counts: DataFrame) -> DataFrame:
        return partial_counts.groupBy("word").agg(
            F.sum("n").alias("n"), F.sum("n_songs").alias("n_songs")
        )

    counts = UpsertTable(
        spark,
        f"{out_dir}/word_counts",
        "word string, n bigint, n_songs bigint",
        ["word"],
        sum_counts,
    )

    def process_batch(songs: DataFrame, batch_id: int) -> None:
        counts.merge(word_and_song_counts(content.prepare_lyrics(songs)), batch_id)

    ingest_incremental(
        spark, data_dir, "stored_lyrics", out_dir, process_batch, files_per_batch
    )
    return counts.read()
