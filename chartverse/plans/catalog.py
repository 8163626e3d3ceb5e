"""Jobs that build and refresh the song catalog, and reports derived from it."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from chartverse.operators import catalog
from chartverse.operators.charts import normalize_charts
from chartverse.operators.joins import find_duplicate_keys, require_empty
from chartverse.operators.lyrics import ambiguous_hits
from chartverse.operators.sizing import measure
from chartverse.plans.charts import (
    merge_new_files,
    normalized_charts,
    number_one_changes,
)
from chartverse.scratch import materialize, new_folder
from chartverse.session import run_concurrently
from chartverse.sources.stores import UpsertTable
from chartverse.sources.tables import read_table, write_table

__all__ = [
    "artist_genders",
    "catalog_merge_refresh",
    "gender_share_by_decade",
    "hits_by_decade",
    "join_key_violations",
    "song_catalog_build",
    "top_artists_by_decade",
    "untagged_top_artists",
]


def charted_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the song catalog from the loaded chart rows, without gender labels."""
    return catalog.compute_song_spans(normalized_charts(spark, data_dir))


def artist_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the artist tag sheet and apply its corrections."""
    return catalog.resolve_labels(read_table(spark, data_dir, "artist_tags"))


def tagged_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the full song catalog from the loaded chart rows, including gender labels."""
    return catalog.build_song_catalog(
        normalized_charts(spark, data_dir), read_table(spark, data_dir, "artist_tags")
    )


def artist_genders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return at most one gender per manually tagged artist, with its source (tag sheet or correction)."""
    return artist_labels(spark, data_dir).drop("n_genders")


def hits_by_decade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each artist's songs by the decade in which they first charted."""
    return catalog.hits_by_decade(charted_songs(spark, data_dir))


def top_artists_by_decade(
    spark: SparkSession, data_dir: str, *, k: int = catalog.TOP_ARTISTS
) -> DataFrame:
    """Return the artists with the most charting songs in each decade."""
    return catalog.top_artists(charted_songs(spark, data_dir), k)


def untagged_top_artists(
    spark: SparkSession, data_dir: str, *, k: int = catalog.TOP_ARTISTS
) -> DataFrame:
    """Return the top artists who lack a valid gender label and need manual tagging."""
    return catalog.find_untagged_artists(
        top_artists_by_decade(spark, data_dir, k=k), artist_labels(spark, data_dir)
    )


def gender_share_by_decade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count charting songs, artists and number ones by gender and decade."""
    return catalog.compute_gender_shares(tagged_songs(spark, data_dir))


def write_catalog(charts: DataFrame, labels: DataFrame, out_dir: str) -> DataFrame:
    """Write and validate `catalog`, and write `top_artists` and `conflicting_tags` to the same directory."""
    songs = write_table(
        catalog.join_labels(catalog.compute_song_spans(charts), labels),
        f"{out_dir}/catalog",
    )
    run_concurrently(
        charts.sparkSession,
        lambda: require_empty(
            find_duplicate_keys(songs, catalog.SONG_KEY_COLUMNS),
            "Each song must have one catalog row",
        ),
        lambda: write_table(catalog.top_artists(songs), f"{out_dir}/top_artists"),
        lambda: write_table(
            catalog.find_conflicting_labels(labels), f"{out_dir}/conflicting_tags"
        ),
    )
    return songs


def song_catalog_build(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    strict: bool = False,
) -> DataFrame:
    """Build `catalog` from chart rows: one row per song with chart span, peak, decade and gender.

    Also writes the normalized `charts`, `top_artists`, `number_ones` and `conflicting_tags`. An artist
    with conflicting tags gets no gender; with `strict`, any such conflict fails the job.
    """
    out_dir = out_dir or new_folder(spark, "song_catalog_build")
    charts, labels, _ = run_concurrently(
        spark,
        lambda: write_table(normalized_charts(spark, data_dir), f"{out_dir}/charts"),
        lambda: materialize(artist_labels(spark, data_dir)),
        lambda: write_table(
            number_one_changes(spark, data_dir), f"{out_dir}/number_ones"
        ),
    )
    if strict:
        require_empty(
            catalog.find_conflicting_labels(labels),
            "An artist must have at most one gender",
        )
    return write_catalog(charts, labels, out_dir)


def catalog_store(spark: SparkSession, out_dir: str) -> UpsertTable:
    """Return the `catalog_merge_refresh` table under `out_dir`, which holds each song's current and initial span."""
    schema = ", ".join(
        [catalog.SPANS_SCHEMA, *map(" ".join, catalog.ORIGINAL_SPAN_TYPES.items())]
    )

    def merge_song_spans(spans: DataFrame) -> DataFrame:
        return catalog.merge_spans(spans, *catalog.ORIGINAL_SPAN_TYPES)

    return UpsertTable(
        spark,
        f"{out_dir}/catalog_store",
        schema,
        catalog.SONG_KEY_COLUMNS,
        merge_song_spans,
    )


def catalog_merge_refresh(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Incrementally merge new weekly files into `catalog_store` without reprocessing the chart history.

    Only the first run reads the loaded chart rows. `change_kind` is relative to that initial load, so
    a restarted or repeated merge reports the same changes.
    """
    store = catalog_store(spark, out_dir or new_folder(spark, "catalog_merge_refresh"))
    original_span = dict(
        zip(catalog.ORIGINAL_SPAN_TYPES, map(col, catalog.SPAN_COLUMNS))
    )
    null_span = {
        name: lit(None).cast(dtype)
        for name, dtype in catalog.ORIGINAL_SPAN_TYPES.items()
    }
    store.merge(charted_songs(spark, data_dir).withColumns(original_span), batch_id=0)
    merge_new_files(
        store,
        data_dir,
        lambda df: catalog.compute_song_spans(normalize_charts(df)).withColumns(
            null_span
        ),
    )
    return catalog.classify_span_changes(store.read())


def join_key_violations(
    spark: SparkSession, data_dir: str, *, strict: bool = False
) -> DataFrame:
    """Return the join keys that would cause fan-out when joining songs to tags, lyrics and search results.

    With `strict`, any such key raises `DataValidationError`. The jobs that run those joins accept the same flag.
    """
    songs = measure(catalog.distinct_songs(normalized_charts(spark, data_dir)))
    checks = {
        "artist_gender": catalog.find_conflicting_labels(
            artist_labels(spark, data_dir)
        ),
        "song_id": find_duplicate_keys(songs.frame, ["song_id"]),
        "lyric_hit": ambiguous_hits(songs, read_table(spark, data_dir, "lyric_hits")),
    }
    check_results = (keys.select(lit(name), "*") for name, keys in checks.items())
    violations = reduce(DataFrame.union, check_results).toDF(
        "check_name", "key_value", "n_values"
    )
    if strict:
        require_empty(violations, "Join keys must be unique")
    return violations
