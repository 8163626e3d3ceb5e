"""Streaming jobs for chart pages, weekly chart files and chart entries."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from chartverse.operators import catalog, charts
from chartverse.plans.catalog import artist_labels
from chartverse.plans.charts import CHARTS_SCHEMA
from chartverse.scratch import materialize, new_folder
from chartverse.session import run_concurrently
from chartverse.sources import chart_files, chart_pages
from chartverse.sources.stores import AppendTable, UpsertTable, latest_row_resolver
from chartverse.streaming.ingest import FILES_PER_BATCH, ingest_incremental

__all__ = [
    "stream_chart_files",
    "stream_chart_pages",
    "stream_number_one_changes",
    "stream_song_catalog",
]

_PAGE_SCHEMA = (
    "page_id bigint, chart_id bigint, chart_date date, fetched_at timestamp_ntz"
)
_PAGE_ROW_SCHEMA = f"{_PAGE_SCHEMA}, chart_rank int, song string, artist string"
_LEADER_SCHEMA = f"{CHARTS_SCHEMA}, loaded_at timestamp_ntz, is_change boolean"
_INVALID_RECORD_SCHEMA = (
    "file_path string, chart_id bigint, record_num int, record string, problem string"
)


def stream_chart_pages(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Upsert each week's latest valid page into `page_weeks`; quarantine pages with no chart in `rowless_pages`."""
    out_dir = out_dir or new_folder(spark, "stream_chart_pages")
    keep_latest = partial(charts.newest_weeks, version=["fetched_at", "page_id", "run"])
    weeks = UpsertTable(
        spark,
        f"{out_dir}/page_weeks",
        _PAGE_ROW_SCHEMA,
        charts.WEEK_KEY_COLUMNS,
        keep_latest,
    )
    quarantine = AppendTable(spark, f"{out_dir}/rowless_pages", _PAGE_SCHEMA)

    def process_batch(pages: DataFrame, batch_id: int) -> None:
        parsed = materialize(chart_pages.parse_pages(pages))
        run_concurrently(
            spark,
            lambda: quarantine.append(chart_pages.rowless_pages(parsed), batch_id),
            lambda: weeks.merge(
                chart_pages.ranked_entries(charts.get_latest_pages(parsed)), batch_id
            ),
        )

    ingest_incremental(
        spark, data_dir, "chart_pages", out_dir, process_batch, files_per_batch
    )
    return weeks.read().drop("fetched_at")


def stream_chart_files(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Append each weekly file to `file_charts` exactly once; quarantine bad records in `invalid_records`."""
    out_dir = out_dir or new_folder(spark, "stream_chart_files")
    file_charts = AppendTable(
        spark, f"{out_dir}/file_charts", f"file_path string, {CHARTS_SCHEMA}"
    )
    quarantine = AppendTable(
        spark, f"{out_dir}/invalid_records", _INVALID_RECORD_SCHEMA
    )

    def process_batch(files: DataFrame, batch_id: int) -> None:
        records = materialize(chart_files.file_records(files))
        run_concurrently(
            spark,
            lambda: quarantine.append(chart_files.invalid_records(records), batch_id),
            lambda: file_charts.append(
                charts.normalize_charts(chart_files.valid_records(records)), batch_id
            ),
        )

    ingest_incremental(
        spark, data_dir, "chart_files", out_dir, process_batch, files_per_batch
    )
    return file_charts.read()


def stream_song_catalog(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Incrementally update the song `catalog` from chart entries, which may arrive out of order."""
    out_dir = out_dir or new_folder(spark, "stream_song_catalog")
    schema = f"{catalog.SPANS_SCHEMA}, gender string"
    labels = artist_labels(spark, data_dir)

    def merge_and_label_spans(spans: DataFrame) -> DataFrame:
        return catalog.join_labels(catalog.merge_spans(spans), labels)

    songs = UpsertTable(
        spark,
        f"{out_dir}/catalog",
        schema,
        catalog.SONG_KEY_COLUMNS,
        merge_and_label_spans,
    )

    def process_batch(entries: DataFrame, batch_id: int) -> None:
        songs.merge(
            catalog.join_labels(
                catalog.compute_song_spans(charts.normalize_charts(entries)), labels
            ),
            batch_id,
        )

    ingest_incremental(
        spark, data_dir, "chart_entries", out_dir, process_batch, files_per_batch
    )
    return songs.read()


def stream_number_one_changes(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Track each chart's number-one changes in `number_ones`, handling late and corrected weeks.

    A late week can add or retract changes, so the table stores every week's number one with an `is_change` flag.
    Charts affected by a batch are recomputed, and only the weeks that differ are upserted.
    """
    out_dir = out_dir or new_folder(spark, "stream_number_one_changes")
    leaders = UpsertTable(
        spark,
        f"{out_dir}/number_ones",
        _LEADER_SCHEMA,
        charts.WEEK_KEY_COLUMNS,
        latest_row_resolver(*charts.WEEK_KEY_COLUMNS),
    )

    def process_batch(entries: DataFrame, batch_id: int) -> None:
        incoming = materialize(
            charts.get_weekly_leaders(charts.normalize_charts(entries))
        )
        existing = leaders.read().join(
            incoming.select("chart_id").distinct(), "chart_id", "left_semi"
        )
        updated = charts.flag_leader_changes(
            charts.get_weekly_leaders(existing.drop("is_change").unionByName(incoming))
        )
        leaders.merge(updated.select(*existing.columns).exceptAll(existing), batch_id)

    ingest_incremental(
        spark, data_dir, "chart_entries", out_dir, process_batch, files_per_batch
    )
    return (
        leaders.read().filter("is_change").drop("chart_rank", "loaded_at", "is_change")
    )
