"""Match search hits to songs and track which songs have lyrics."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc_nulls_last, coalesce, col, lit, when

from chartverse.functions.text import (
    NOT_FOUND,
    clean_lyrics,
    normalize_name,
    count_splits,
    simplify_name,
)
from chartverse.operators.catalog import SONG_KEY_COLUMNS
from chartverse.operators.content import MAX_SONG_PIECES
from chartverse.operators.fuzzy import CHARS_PER_EDIT, fuzzy_match_names
from chartverse.operators.joins import find_duplicate_keys
from chartverse.operators.ordering import first_per_group
from chartverse.operators.sizing import Sized, measure


def clean_hit_lyrics(raw_text: Column) -> Column:
    """Return a search hit's cleaned lyrics, or the `NOT_FOUND` sentinel if it has none."""
    return coalesce(clean_lyrics(raw_text), lit(NOT_FOUND))


def normalize_hits(hits: DataFrame) -> DataFrame:
    """Drop hits with a null `title` or `artist` and normalize both columns for matching."""
    valid_hits = hits.dropna(subset=["title", "artist"])
    return valid_hits.withColumns(
        {name: normalize_name(col(name)) for name in ("title", "artist")}
    )


def _candidate_hits(songs: Sized, hits: DataFrame) -> DataFrame:
    """Return the hits that have text and match one of `songs`, with the matching `song_id`."""
    valid_hits = normalize_hits(hits.dropna(subset="raw_text")).withColumnRenamed(
        "artist", "artist_strip"
    )
    return valid_hits.join(songs.among_many(), list(SONG_KEY_COLUMNS)).select(
        "song_id", "hit_id", "fetched_at", "raw_text"
    )


def lookup_lyrics(songs: Sized, hits: DataFrame) -> DataFrame:
    """Return `lyrics` for every distinct id in `songs`, taken from the earliest hit that has text.

    Every song also gets a placeholder row with null text, which is selected only if no hit matches.
    """
    candidates = _candidate_hits(songs, hits).unionByName(
        songs.frame.select("song_id"), allowMissingColumns=True
    )
    earliest_hits = first_per_group(
        candidates, ["song_id"], [asc_nulls_last("fetched_at"), "hit_id"]
    )
    return earliest_hits.select(
        "song_id", clean_hit_lyrics(col("raw_text")).alias("lyrics")
    )


def ambiguous_hits(songs: Sized, hits: DataFrame) -> DataFrame:
    """Return the song ids with multiple distinct candidate hits in `lookup_lyrics`, and their hit counts."""
    return find_duplicate_keys(
        _candidate_hits(songs, hits).select("song_id", "hit_id").distinct(), ["song_id"]
    )


def fuzzy_lookup_lyrics(
    songs: DataFrame, hits: DataFrame, chars_per_edit: int = CHARS_PER_EDIT
) -> DataFrame:
    """Like `lookup_lyrics`, but with fuzzy name matching. Return `song_id`, `lyrics`, `hit_id` and `distance`.

    A hit must match both the song's simplified title and its simplified artist under `fuzzy_match_names`. The hit
    with the lowest total distance is selected, with ties going to the earliest. Unmatched songs are dropped.
    Artists are matched first, then titles within matching artists. Text is not shuffled until the best hits are known.
    """

    def build_match_keys(title_col: str, artist_col: str) -> list[Column]:
        return [
            simplify_name(col(title_col)).alias("name"),
            simplify_name(col(artist_col)).alias("artist"),
        ]

    valid_hits = hits.dropna(subset="raw_text")
    key_cols = ["artist", "name"]
    order_cols = ["fetched_at", "hit_id"]
    song_keys = measure(
        songs.select("song_id", *build_match_keys(*SONG_KEY_COLUMNS))
    ).frame
    hit_keys = measure(
        first_per_group(
            valid_hits.select(*order_cols, *build_match_keys("title", "artist")),
            key_cols,
            order_cols,
        )
    )

    artist_matches = fuzzy_match_names(
        *(df.selectExpr("artist name") for df in (song_keys, hit_keys.frame)),
        (),
        chars_per_edit
    )
    song_keys = song_keys.withColumnRenamed("artist", "left_name").join(
        measure(artist_matches).among_many(), "left_name"
    )
    song_keys = measure(
        song_keys.selectExpr(
            "song_id", "name", "right_name AS artist", "distance AS artist_distance"
        )
    ).frame
    title_matches = measure(
        fuzzy_match_names(song_keys, hit_keys.frame, ["artist"], chars_per_edit)
    )

    matches = song_keys.withColumnRenamed("name", "left_name").join(
        title_matches.among_many(), ["artist", "left_name"]
    )
    matches = matches.selectExpr(
        "song_id",
        "artist",
        "right_name AS name",
        "distance + artist_distance AS distance",
    )
    best_matches = first_per_group(
        matches.join(hit_keys.among_many(), key_cols),
        ["song_id"],
        ["distance", *order_cols],
    )
    best_hits = measure(
        best_matches.select("song_id", "hit_id", "distance")
    ).among_many()
    texts = first_per_group(
        valid_hits.select("hit_id", "raw_text").join(best_hits, "hit_id"),
        ["song_id"],
        ["hit_id"],
    )
    return texts.select(
        "song_id",
        clean_hit_lyrics(col("raw_text")).alias("lyrics"),
        "hit_id",
        "distance",
    )


def songs_without_lyrics(songs: DataFrame, lyrics: DataFrame) -> DataFrame:
    """Return the songs not yet looked up. Any stored row excludes a song, so misses are not retried."""
    return songs.join(lyrics.select("song_id"), "song_id", "left_anti").select(
        *songs.columns
    )


def lyrics_status(
    catalog: DataFrame, lyrics: DataFrame, limit: int = MAX_SONG_PIECES
) -> DataFrame:
    """Return every catalog song with its lyrics `status`, plus stored rows missing from the catalog (`orphan`)."""
    text = col("lyrics")
    stored_status = (
        when(text.isNull(), "no_text")
        .when(text == NOT_FOUND, "not_found")
        .when(count_splits(text) >= limit, "too_long")
        .otherwise("usable")
    )
    joined = catalog.join(
        lyrics.select("song_id", stored_status.alias("stored")), "song_id", "full"
    )
    status = when(col("song_decade").isNull(), "orphan").otherwise(
        coalesce("stored", lit("pending"))
    )
    return joined.withColumn("status", status).drop("stored")
