"""Normalise weekly chart rows, select the latest version of each week, and track number ones."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    count_if,
    desc,
    greatest,
    lag,
    lit,
    lower,
    min_by,
    rank,
    size,
    when,
)

from chartverse.functions.columns import with_pushdown_barrier
from chartverse.functions.songs import primary_artist
from chartverse.operators.joins import anti_join
from chartverse.operators.ordering import first_per_group

WEEK_KEY_COLUMNS = ["chart_id", "chart_date"]
CHART_COLUMNS = [*WEEK_KEY_COLUMNS, "chart_rank", "title", "artist", "artist_strip"]

# Badge labels that chart pages show in place of the artist name.
BADGES = ("new", "re-entry")


def normalize_charts(raw: DataFrame) -> DataFrame:
    """Replace `song` with the lower-case `title` and add the lead artist as `artist_strip`."""
    return raw.withColumns(
        {"title": lower("song"), "artist_strip": primary_artist(col("artist"))}
    ).drop("song")


def drop_badge_rows(charts: DataFrame, badges: Sequence[str] = BADGES) -> DataFrame:
    """Drop rows whose title or lead artist is null, or whose artist is a badge label."""
    is_valid = col("title").isNotNull() & ~col("artist_strip").isin(*badges)
    return with_pushdown_barrier(charts, "artist_strip").filter(is_valid)


def union_charts(*sources: DataFrame) -> DataFrame:
    """Union normalised chart rows from several sources, keeping duplicates."""
    return reduce(
        DataFrame.unionByName, (source.select(*CHART_COLUMNS) for source in sources)
    )


def find_pending_dates(requested: DataFrame, *existing: DataFrame) -> DataFrame:
    """Return the `requested` rows whose week is not in any of the `existing` tables."""
    return anti_join(
        requested,
        reduce(DataFrame.union, (df.select(*WEEK_KEY_COLUMNS) for df in existing)),
        WEEK_KEY_COLUMNS,
    )


def get_latest_pages(pages: DataFrame) -> DataFrame:
    """Return the most recently fetched parsed page for each week, ignoring pages without chart entries."""
    return first_per_group(
        pages.filter(size("entries") > 0),
        WEEK_KEY_COLUMNS,
        [desc("fetched_at"), desc("page_id")],
    )


def newest_weeks(rows: DataFrame, version: Sequence[str]) -> DataFrame:
    """Return the rows of each week's latest file or page, as ordered by the `version` columns."""
    version_rank = rank().over(
        Window.partitionBy(*WEEK_KEY_COLUMNS).orderBy(*map(desc, version))
    )
    return rows.withColumn("_age", version_rank).filter(col("_age") == 1).drop("_age")


def audit_weeks(charts: DataFrame) -> DataFrame:
    """Compute weekly row counts and data quality metrics that detect bad scrapes and duplicate loads."""
    song_counts = charts.groupBy(
        *WEEK_KEY_COLUMNS, "chart_rank", "title", "artist_strip"
    ).agg(count("*").alias("n_rows"))

    def count_rows_where(condition: Column) -> Column:
        return F.sum(when(condition, col("n_rows")).otherwise(0))

    rank_stats = song_counts.groupBy(*WEEK_KEY_COLUMNS, "chart_rank").agg(
        F.sum("n_rows").alias("n_rows"),
        (count("*") > 1).alias("in_conflict"),
        count_rows_where(col("artist_strip").isin(*BADGES)).alias("badge_rows"),
        count_rows_where(col("title").isNull() | col("artist_strip").isNull()).alias(
            "null_rows"
        ),
    )
    return rank_stats.groupBy(*WEEK_KEY_COLUMNS).agg(
        F.sum("n_rows").alias("n_rows"),
        F.max("chart_rank").alias("max_rank"),
        (greatest(F.max("chart_rank"), lit(0)) - count_if(col("chart_rank") > 0)).alias(
            "missing_ranks"
        ),
        count_if(col("n_rows") > 1).alias("repeated_ranks"),
        count_if("in_conflict").alias("conflicting_ranks"),
        F.sum("badge_rows").alias("badge_rows"),
        F.sum("null_rows").alias("null_rows"),
    )


def get_weekly_leaders(charts: DataFrame) -> DataFrame:
    """Return each week's number one, breaking ties by latest load time, then by title and artist."""
    order = [desc("loaded_at"), asc_nulls_last("title"), asc_nulls_last("artist")]
    return first_per_group(
        charts.filter(col("chart_rank") == 1), WEEK_KEY_COLUMNS, order
    )


def _chart_history_window() -> WindowSpec:
    """Return a window over each chart's leaders by date. Partition size is bounded by the number of weeks."""
    return Window.partitionBy("chart_id").orderBy("chart_date")


def flag_leader_changes(leaders: DataFrame) -> DataFrame:
    """Add `is_change` to the output of `get_weekly_leaders`, marking the rows `get_leader_changes` returns."""
    title_changed = col("title") != lag("title").over(_chart_history_window())
    return leaders.withColumn("is_change", coalesce(title_changed, lit(True)))


def get_leader_changes(leaders: DataFrame) -> DataFrame:
    """Return weekly leaders whose title differs from the previous one. A null title always counts as a change."""
    return (
        flag_leader_changes(leaders)
        .filter("is_change")
        .select(*WEEK_KEY_COLUMNS, "title", "artist", "artist_strip")
    )


def compute_leader_streaks(leaders: DataFrame) -> DataFrame:
    """Return one row per streak of weekly leaders with the same title. Missing weeks don't end a streak."""
    numbered = flag_leader_changes(leaders).withColumn(
        "reign_num", count_if("is_change").over(_chart_history_window()).cast("int")
    )
    return numbered.groupBy("chart_id", "reign_num").agg(
        min_by("title", "chart_date").alias("title"),
        min_by("artist_strip", "chart_date").alias("artist_strip"),
        F.min("chart_date").alias("start_date"),
        F.max("chart_date").alias("end_date"),
        count("*").alias("n_weeks"),
    )
