"""The whole collection, from fetched pages to the token table, as one restartable run."""

from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from chartverse.operators.charts import normalize_charts, union_charts
from chartverse.plans import catalog, charts, content, lyrics
from chartverse.scratch import new_folder
from chartverse.session import run_concurrently
from chartverse.sources.stores import Progress
from chartverse.sources.tables import check_schema, read_table, write_table

__all__ = ["charts_to_tokens_run"]

INPUTS = (
    "chart_pages",
    "chart_files",
    "chart_entries",
    "artist_tags",
    "stored_lyrics",
    "lyric_hits",
)
OUTPUTS = (
    "charts",
    "catalog",
    "top_artists",
    "lyrics",
    "corpus",
    "corpus_reduced",
    "sections",
    "lines",
    "tokens",
)


def charts_to_tokens_run(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    as_of: date = charts.AS_OF,
) -> DataFrame:
    """Run every collection job in order and return the row count of each written table.

    Finished stages are recorded per `as_of`. A restart goes on at the first unfinished one, and a run
    for a later day brings all tables up to date.
    """
    out_dir = out_dir or new_folder(spark, "charts_to_tokens_run")
    run_concurrently(
        spark, *(partial(check_schema, spark, data_dir, name) for name in INPUTS)
    )

    def stored(name: str) -> DataFrame:
        if name == "lyrics":
            return lyrics.collected_lyrics(spark, out_dir).read()
        return spark.read.parquet(f"{out_dir}/{name}")

    def backfill_weeks() -> None:
        charts.store_missing_weeks(spark, data_dir, out_dir, as_of)

    def combine_files() -> None:
        charts.chart_files_combine(spark, data_dir, out_dir)

    def gather_charts() -> None:
        backfilled = normalize_charts(charts.backfilled_weeks(spark, out_dir).read())
        rows = union_charts(
            charts.normalized_charts(spark, data_dir), stored("file_charts"), backfilled
        )
        write_table(rows, f"{out_dir}/charts")

    def build_catalog() -> None:
        catalog.write_catalog(
            stored("charts"), catalog.artist_labels(spark, data_dir), out_dir
        )

    def collect_lyrics() -> None:
        lyrics.append_lyrics(
            stored("catalog"),
            read_table(spark, data_dir, "lyric_hits"),
            data_dir,
            out_dir,
        )

    def build_content() -> None:
        content.write_content_tables(stored("lyrics"), stored("catalog"), out_dir)

    progress = Progress(spark, f"{out_dir}/_progress/{as_of}")
    sources = (backfill_weeks, combine_files)
    run_concurrently(
        spark, *(partial(progress.once, stage.__name__, stage) for stage in sources)
    )
    for stage in (gather_charts, build_catalog, collect_lyrics, build_content):
        progress.once(stage.__name__, stage)

    tables = zip(
        OUTPUTS, run_concurrently(spark, *(partial(stored, name) for name in OUTPUTS))
    )
    counts = (
        rows.agg(lit(name).alias("table_name"), count("*").alias("row_count"))
        for name, rows in tables
    )
    return reduce(DataFrame.union, counts)
