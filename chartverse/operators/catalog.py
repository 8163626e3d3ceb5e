"""The song catalog, artist gender labels, and the rankings derived from them."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    expr,
    when,
)

from chartverse.functions.songs import song_key, year_and_decade
from chartverse.functions.text import strip_text
from chartverse.operators.charts import drop_badge_rows
from chartverse.operators.joins import skew_safe_join
from chartverse.operators.ordering import top_per_group
from chartverse.operators.sizing import measure

SONG_KEY_COLUMNS = ["title", "artist_strip"]
SPAN_COLUMNS = ["first_date", "last_date", "min_rank"]
ORIGINAL_SPAN_TYPES = {
    "original_first_date": "date",
    "original_last_date": "date",
    "original_min_rank": "int",
}
SPANS_SCHEMA = (
    "title string, artist_strip string, song_id string, first_date date, last_date date, min_rank int, "
    "song_year int, song_decade int"
)

TOP_ARTISTS = 200


def _song_id() -> Column:
    return song_key(col("title"), col("artist_strip")).alias("song_id")


def distinct_songs(charts: DataFrame) -> DataFrame:
    """Return the title, lead artist and ID of each distinct song in normalised chart rows."""
    return compute_song_spans(charts).select(*SONG_KEY_COLUMNS, "song_id")


def merge_spans(spans: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Merge partial spans into one row per song. Row order and duplicates don't affect the result.

    The `passthrough_columns` are preserved. Each must have at most one non-null value per song.
    """
    merged = spans.groupBy(*SONG_KEY_COLUMNS).agg(
        _song_id(),
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
        F.min("min_rank").alias("min_rank"),
        *(F.max(name).alias(name) for name in passthrough_columns),
    )
    year, decade = year_and_decade(col("first_date"))
    return merged.withColumns({"song_year": year, "song_decade": decade})


def compute_song_spans(charts: DataFrame) -> DataFrame:
    """Compute each song's ID, first and last chart dates, best rank, and debut year and decade."""
    appearances = drop_badge_rows(charts).select(
        *SONG_KEY_COLUMNS, "chart_date", "chart_date", "chart_rank"
    )
    return merge_spans(appearances.toDF(*SONG_KEY_COLUMNS, *SPAN_COLUMNS))


def classify_span_changes(spans: DataFrame) -> DataFrame:
    """Replace the `ORIGINAL_SPAN_TYPES` columns with `change_kind`: `inserted`, `updated` or `unchanged`."""
    is_unchanged = expr(
        " AND ".join(
            f"{new} = {old}" for new, old in zip(SPAN_COLUMNS, ORIGINAL_SPAN_TYPES)
        )
    )
    change_kind = (
        when(is_unchanged, "unchanged")
        .when(~is_unchanged, "updated")
        .otherwise("inserted")
    )
    return spans.withColumn("change_kind", change_kind).drop(*ORIGINAL_SPAN_TYPES)


def resolve_labels(tags: DataFrame) -> DataFrame:
    """Resolve tags to one row per artist, with `gender`, `status` and the candidate count `n_genders`.

    Overrides take precedence over the sheet. If the applicable tags disagree, the gender is null and the
    status is `conflict`, so joining on the result never duplicates songs.
    """
    cleaned = tags.withColumn("artist_strip", strip_text(col("artist_strip"))).dropna(
        subset="artist_strip"
    )
    genders = cleaned.groupBy("artist_strip", "gender").agg(
        bool_or("is_override").alias("is_override")
    )
    override_gender = when(col("is_override"), col("gender"))
    has_override = count(override_gender) > 0
    artists = genders.groupBy("artist_strip").agg(
        coalesce(F.min(override_gender), F.min("gender")).alias("candidate"),
        when(has_override, count(override_gender))
        .otherwise(count("gender"))
        .alias("n_genders"),
        when(has_override, "override").otherwise("sheet").alias("origin"),
    )
    n_genders = col("n_genders")
    status = (
        when(n_genders == 0, "untagged")
        .when(n_genders > 1, "conflict")
        .otherwise(col("origin"))
    )
    gender = when(n_genders == 1, col("candidate"))
    return artists.select(
        "artist_strip", gender.alias("gender"), status.alias("status"), "n_genders"
    )


def find_conflicting_labels(labels: DataFrame) -> DataFrame:
    """Return the artists from `resolve_labels` that have conflicting tags."""
    return labels.filter(col("status") == "conflict").select(
        "artist_strip", "n_genders"
    )


def join_labels(songs: DataFrame, labels: DataFrame) -> DataFrame:
    """Add `gender` from `resolve_labels`. It is null for artists without a valid tag."""
    genders = measure(labels.select("artist_strip", "gender").dropna())
    return skew_safe_join(songs, genders, ["artist_strip"], "left").select(
        *songs.columns, "gender"
    )


def build_song_catalog(charts: DataFrame, tags: DataFrame) -> DataFrame:
    """Join the output of `compute_song_spans` with each lead artist's gender."""
    return join_labels(compute_song_spans(charts), resolve_labels(tags))


def hits_by_decade(catalog: DataFrame) -> DataFrame:
    """Count songs per artist and decade. Each song counts once, in its debut decade."""
    return catalog.groupBy("song_decade", "artist_strip").agg(
        count("*").alias("num_hits")
    )


def top_artists(catalog: DataFrame, k: int = TOP_ARTISTS) -> DataFrame:
    """Return the `k` artists with the most songs in each decade, breaking ties by name."""
    order = [desc("num_hits"), "artist_strip"]
    return top_per_group(
        hits_by_decade(catalog), ["song_decade"], order, k, "artist_rank"
    )


def find_untagged_artists(ranked_artists: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the `top_artists` without a resolved gender, with the `reason` and their ranking statistics."""
    artists = ranked_artists.groupBy("artist_strip").agg(
        count("*").alias("n_decades"),
        F.sum("num_hits").alias("num_hits"),
        F.min("artist_rank").alias("best_rank"),
    )
    reason = when(col("status") == "conflict", "conflict").otherwise("untagged")
    untagged = artists.join(labels, "artist_strip", "left").filter(
        col("gender").isNull()
    )
    return untagged.select(
        "artist_strip", reason.alias("reason"), "n_decades", "num_hits", "best_rank"
    )


def compute_gender_shares(catalog: DataFrame) -> DataFrame:
    """Count songs, artists and number ones per decade and gender, with each gender's share of the decade's songs."""
    counts = catalog.groupBy("song_decade", "gender").agg(
        count("*").alias("n_songs"),
        count_distinct("artist_strip").alias("n_artists"),
        count_if(col("min_rank") == 1).alias("n_number_ones"),
    )
    return counts.withColumn(
        "share",
        col("n_songs") / F.sum("n_songs").over(Window.partitionBy("song_decade")),
    )
