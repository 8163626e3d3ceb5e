"""Ingestion and validation of the weekly charts."""

from collections.abc import Callable
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit

from chartverse import scratch
from chartverse.functions.songs import chart_calendar, is_chart_date
from chartverse.operators import charts
from chartverse.operators.sizing import measure
from chartverse.scratch import new_folder
from chartverse.session import run_concurrently
from chartverse.sources import chart_files, chart_pages
from chartverse.sources.stores import AppendTable, DatedCsvTable, UpsertTable
from chartverse.sources.tables import read_table, write_table

__all__ = [
    "chart_backfill",
    "chart_file_audit",
    "chart_files_combine",
    "chart_page_rows",
    "chart_week_audit",
    "chart_weeks_upsert",
    "normalized_charts",
    "number_one_changes",
    "number_one_reigns",
    "pending_chart_weeks",
    "stored_chart_weeks",
]

# Default cutoff date for chart ingestion. It is never read from the system clock,
# so runs are reproducible.
AS_OF = date(2022, 4, 27)

CHARTS_SCHEMA = "chart_id bigint, chart_date date, chart_rank int, title string, artist string, artist_strip string"
_PAGE_ROWS_SCHEMA = (
    "chart_id bigint, chart_date date, chart_rank int, song string, artist string"
)


def normalized_charts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return chart rows with lowercase titles and each credit reduced to its lead artist."""
    return charts.normalize_charts(read_table(spark, data_dir, "chart_entries")).select(
        *charts.CHART_COLUMNS
    )


def chart_week_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit weeks for scraping errors and duplicate loads: missing or conflicting ranks, badges and blank values."""
    return charts.audit_weeks(normalized_charts(spark, data_dir))


def _weekly_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    return charts.get_weekly_leaders(
        charts.normalize_charts(read_table(spark, data_dir, "chart_entries"))
    )


def number_one_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every change of number-one song on each chart."""
    return charts.get_leader_changes(_weekly_leaders(spark, data_dir))


def number_one_reigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the duration of every number-one streak on each chart."""
    return charts.compute_leader_streaks(_weekly_leaders(spark, data_dir))


def stored_chart_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the weeks stored as files, using only the file names."""
    return chart_files.stored_dates(read_table(spark, data_dir, "chart_files"))


def _stored_weeks(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return [
        read_table(spark, data_dir, "chart_entries"),
        stored_chart_weeks(spark, data_dir),
    ]


def pending_chart_weeks(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """List the weeks to download for every known chart: those neither loaded nor stored as files."""
    tables = (
        read_table(spark, data_dir, name)
        for name in ("chart_pages", "chart_files", "chart_entries")
    )
    chart_ids = reduce(
        DataFrame.union, (table.select("chart_id") for table in tables)
    ).distinct()
    calendar = chart_ids.withColumn("chart_date", explode(chart_calendar(as_of)))
    return charts.find_pending_dates(calendar, *_stored_weeks(spark, data_dir))


def chart_page_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract rank, song and artist from every fetched chart page."""
    return chart_pages.extract_chart_rows(
        read_table(spark, data_dir, "chart_pages").drop("fetched_at")
    )


def backfilled_weeks(spark: SparkSession, out_dir: str) -> DatedCsvTable:
    """Return the table that `chart_backfill` maintains under `out_dir`."""
    return DatedCsvTable(spark, f"{out_dir}/chart_weeks", _PAGE_ROWS_SCHEMA)


def store_missing_weeks(
    spark: SparkSession, data_dir: str, out_dir: str, as_of: date
) -> None:
    """Run the write step of `chart_backfill`, parsing only the pages of missing weeks."""
    store = backfilled_weeks(spark, out_dir)
    pages = read_table(spark, data_dir, "chart_pages").filter(
        is_chart_date(col("chart_date"), as_of)
    )
    pending_pages = charts.find_pending_dates(
        pages, store.read(), *_stored_weeks(spark, data_dir)
    )
    parsed = measure(
        chart_pages.parse_pages(pending_pages), any_chart="bool_or(size(entries) > 0)"
    )
    write_table(chart_pages.rowless_pages(parsed.frame), f"{out_dir}/rowless_pages")
    if parsed.metrics["any_chart"]:
        store.append(chart_pages.ranked_entries(charts.get_latest_pages(parsed.frame)))


def chart_backfill(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    as_of: date = AS_OF,
) -> DataFrame:
    """Backfill every missing week from its latest valid page.

    The weeks are appended to `chart_weeks` as CSV partitioned by date. Pages of missing weeks that have no
    chart entries are listed in `rowless_pages`. Reruns append only the weeks that are still missing.
    """
    out_dir = out_dir or new_folder(spark, "chart_backfill")
    store_missing_weeks(spark, data_dir, out_dir, as_of)
    return backfilled_weeks(spark, out_dir).read()


def chart_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify weekly files as usable, damaged, empty or ignored, so that invalid weeks can be refetched."""
    return chart_files.audit_files(read_table(spark, data_dir, "chart_files"))


def chart_files_combine(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Combine the valid records of all weekly files into `file_charts`, and write the rest to `invalid_records`."""
    out_dir = out_dir or new_folder(spark, "chart_files_combine")
    records = scratch.store(
        chart_files.file_records(read_table(spark, data_dir, "chart_files")), "records"
    )
    combined = charts.normalize_charts(chart_files.valid_records(records)).select(
        "file_path", *charts.CHART_COLUMNS
    )
    file_charts, _ = run_concurrently(
        spark,
        lambda: write_table(combined, f"{out_dir}/file_charts"),
        lambda: write_table(
            chart_files.invalid_records(records), f"{out_dir}/invalid_records"
        ),
    )
    return file_charts


def merge_new_files(
    store: UpsertTable, data_dir: str, transform: Callable[[DataFrame], DataFrame]
) -> None:
    """Transform and upsert the valid records of weekly files added or modified since the last merge.

    Files are marked as processed only after the upsert, so a failure in between reprocesses them (at-least-once).
    """
    spark = store.spark
    version_cols = ["file_path", "modified_at"]
    processed_files = AppendTable(
        spark,
        f"{store.path}/merged_files",
        "file_path string, modified_at timestamp_ntz",
    )
    files = read_table(spark, data_dir, "chart_files")
    new_files = measure(
        files.select(*version_cols).join(
            processed_files.read(), version_cols, "left_anti"
        )
    )
    if new_files.n_rows:
        records = chart_files.file_records(
            files.join(new_files.hinted(), version_cols, "left_semi")
        )
        store.merge(transform(chart_files.valid_records(records)))
        processed_files.append(new_files.frame)


def chart_weeks_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert the weekly files into `chart_store`, replacing each week entirely with its latest file.

    The first run initializes the table from the loaded chart rows. Later runs parse and write only
    new or modified files.
    """
    out_dir = out_dir or new_folder(spark, "chart_weeks_upsert")
    version_cols = ["modified_at", "file_path"]
    store = UpsertTable(
        spark,
        f"{out_dir}/chart_store",
        f"{CHARTS_SCHEMA}, modified_at timestamp_ntz, file_path string",
        charts.WEEK_KEY_COLUMNS,
        partial(charts.newest_weeks, version=[*version_cols, "run"]),
    )
    null_file_cols = {
        "modified_at": lit(None).cast("timestamp_ntz"),
        "file_path": lit(None).cast("string"),
    }
    store.merge(
        normalized_charts(spark, data_dir).withColumns(null_file_cols), batch_id=0
    )
    merge_new_files(
        store,
        data_dir,
        lambda df: charts.normalize_charts(charts.newest_weeks(df, version_cols)),
    )
    return store.read().drop(*version_cols)
