"""The corpus and its hierarchy: songs, sections, lines and tokens.

After the catalog join, each level is built with narrow transformations, so none requires a shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    lag,
    lit,
    posexplode,
    trim,
    when,
    zeroifnull,
)

from chartverse.functions.columns import with_pushdown_barrier
from chartverse.functions.text import (
    LINE_END,
    NOT_FOUND,
    SECTION_END,
    is_word,
    count_splits,
    prep_text,
    split_literal,
)
from chartverse.operators.joins import validated_join
from chartverse.scratch import materialize

SONG_COLUMNS = [
    "song_id",
    "song_decade",
    "song_year",
    "gender",
    "artist_strip",
    "title",
]

# Text at or above these sizes is assumed to have been fetched by mistake, such as a novel or a script.
MAX_SONG_PIECES = 1000
MAX_SECTIONS = 20
MAX_SECTION_LINES = 50
MAX_LINE_PIECES = 100


def drop_missing_lyrics(lyrics: DataFrame) -> DataFrame:
    """Drop rows whose lyrics are null or `NOT_FOUND`. Empty strings are kept."""
    return lyrics.filter(col("lyrics") != NOT_FOUND)


def filter_by_length(
    df: DataFrame, column: str, separator: str = " ", limit: int = MAX_SONG_PIECES
) -> DataFrame:
    """Keep rows whose `column` has fewer than `limit` segments when split on `separator`."""
    return df.filter(count_splits(col(column), separator) < limit)


def exclude_matching_rows(df: DataFrame, column: str, pattern: str) -> DataFrame:
    """Keep rows whose `column` contains no match for the Java regular expression `pattern`."""
    return df.filter(~col(column).rlike(pattern))


def build_corpus(
    lyrics: DataFrame, catalog: DataFrame, strict: bool = False
) -> DataFrame:
    """Inner join the catalog with the available lyrics. Songs that share an ID each get its text, unless `strict`."""
    texts = drop_missing_lyrics(lyrics).select("song_id", "lyrics")
    return (
        validated_join(catalog, texts, ["song_id"], "inner")
        if strict
        else catalog.join(texts, "song_id")
    )


def filter_valid_lyrics(lyrics: DataFrame, limit: int = MAX_SONG_PIECES) -> DataFrame:
    """Drop rows whose lyrics are missing or too long to be a song."""
    return filter_by_length(drop_missing_lyrics(lyrics), "lyrics", limit=limit)


def prepare_lyrics(lyrics: DataFrame, limit: int = MAX_SONG_PIECES) -> DataFrame:
    """Apply `filter_valid_lyrics`, then add the token count as `n_pieces` and the normalised text as `prepped`."""
    text = col("lyrics")
    return filter_valid_lyrics(lyrics, limit).withColumns(
        {"n_pieces": count_splits(text), "prepped": prep_text(text)}
    )


def split_and_explode(
    df: DataFrame, column: str, separator: str, index_column: str, output_column: str
) -> DataFrame:
    """Split `column` into one row per trimmed segment, with a zero-based index. Empty segments are kept."""
    exploded = df.select(
        "*",
        posexplode(split_literal(col(column), separator)).alias(
            index_column, output_column
        ),
    )
    return exploded.withColumn(output_column, trim(output_column)).drop(column)


def sections(prepared: DataFrame) -> DataFrame:
    """Explode prepared songs into one row per section."""
    songs = prepared.drop("lyrics", "n_pieces")
    return split_and_explode(
        songs, "prepped", SECTION_END, "section_num", "section_lyrics"
    )


def lines(section_rows: DataFrame) -> DataFrame:
    """Explode the output of `sections` into one row per line."""
    return split_and_explode(
        section_rows, "section_lyrics", LINE_END, "line_num", "line_lyrics"
    )


def tokens(line_rows: DataFrame) -> DataFrame:
    """Explode the output of `lines` into one row per token. An empty line produces one empty token."""
    return split_and_explode(line_rows, "line_lyrics", " ", "token_num", "token")


def build_text_hierarchy(prepared: DataFrame) -> dict[str, DataFrame]:
    """Return the `sections`, `lines` and `tokens` of prepared songs, keyed by level name."""
    section_rows = sections(prepared)
    line_rows = lines(section_rows)
    return {"sections": section_rows, "lines": line_rows, "tokens": tokens(line_rows)}


def filter_lines_by_limits(
    prepared: DataFrame,
    max_sections: int = MAX_SECTIONS,
    max_lines: int = MAX_SECTION_LINES,
    max_tokens: int = MAX_LINE_PIECES,
) -> DataFrame:
    """Return `lines`, excluding songs, sections and lines at or above their limit. Rows are not renumbered."""
    songs = filter_by_length(
        with_pushdown_barrier(prepared, "prepped"), "prepped", SECTION_END, max_sections
    )
    valid_sections = filter_by_length(
        sections(songs), "section_lyrics", LINE_END, max_lines
    )
    return filter_by_length(lines(valid_sections), "line_lyrics", " ", max_tokens)


def _explode_tokens(prepared: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per word or marker, with `keys`. Every song, even an empty one, has one `starts_song` row."""
    exploded = prepared.select(
        *keys, posexplode(split_literal(col("prepped"), " ")).alias("index", "piece")
    )
    return exploded.select(*keys, "piece", (col("index") == 0).alias("starts_song"))


def compute_structure_totals(prepared: DataFrame) -> DataFrame:
    """Count songs, sections, lines and words per decade and gender, per decade, and overall.

    Each marker starts a new section or line, so all totals can be derived from a single token count.
    """
    keys = ["song_decade", "gender"]
    token = col("piece")
    n_songs = col("songs")
    counts = _explode_tokens(prepared, keys).groupBy(*keys, "piece")
    counts = counts.agg(count("*").alias("n"), count_if("starts_song").alias("songs"))
    # For per-decade and overall distinct counts, count a word only in the first of the few groups that contain it.
    counts = counts.withColumn(
        "earlier", lag("song_decade").over(Window.partitionBy("piece").orderBy(*keys))
    )

    def count_occurrences(condition: Column) -> Column:
        return when(condition, col("n")).otherwise(0)

    metrics = {
        "n_songs": n_songs,
        "n_sections": n_songs + count_occurrences(token == SECTION_END),
        "n_lines": n_songs + count_occurrences(token.isin(SECTION_END, LINE_END)),
        "n_words": count_occurrences(is_word(token)),
    }
    group_totals = counts.groupBy(*keys).agg(
        *(F.sum(expr).alias(name) for name, expr in metrics.items()),
        count_if(is_word(token)).alias("new_to_decade_gender"),
        count_if(is_word(token) & ~col("earlier").eqNullSafe(col("song_decade"))).alias(
            "new_to_decade"
        ),
        count_if(is_word(token) & col("earlier").isNull()).alias("new_to_all"),
    )
    group_totals = materialize(group_totals)

    def roll_up(level_name: str, *group_columns: str) -> DataFrame:
        source_columns = {metric: metric for metric in metrics} | {
            "n_distinct_words": f"new_to_{level_name}"
        }
        totals = group_totals.groupBy(*group_columns).agg(
            *(
                zeroifnull(F.sum(column)).alias(metric)
                for metric, column in source_columns.items()
            )
        )
        return totals.select(lit(level_name).alias("level_name"), "*")

    subtotals = roll_up("decade", "song_decade").unionByName(
        roll_up("all"), allowMissingColumns=True
    )
    return roll_up("decade_gender", *keys).unionByName(
        subtotals, allowMissingColumns=True
    )


def estimate_vocabulary_sizes(prepared: DataFrame, group_column: str) -> DataFrame:
    """Count songs and words per group, and estimate distinct words with HyperLogLog (standard error about 0.6%)."""
    word = when(is_word(col("piece")), col("piece"))
    return (
        _explode_tokens(prepared, [group_column])
        .groupBy(group_column)
        .agg(
            count_if("starts_song").alias("n_songs"),
            count(word).alias("n_words"),
            hll_sketch_estimate(hll_sketch_agg(word, 15)).alias("approx_distinct"),
        )
    )


def compute_song_lengths(lyrics: DataFrame) -> DataFrame:
    """Compute the `length` of each song with lyrics, so downstream joins don't have to shuffle the full text."""
    return drop_missing_lyrics(lyrics).select(
        "song_id", count_splits(col("lyrics")).alias("length")
    )


def compute_length_quantiles(
    songs: DataFrame,
    group_column: str,
    percentiles: Sequence[int],
    limit: int = MAX_SONG_PIECES,
) -> DataFrame:
    """Compute the `percentiles` of `length` per group, and count the songs at or above `limit`.

    Lengths are small integers, so a histogram is both exact and smaller than a sketch.
    """
    histogram = songs.groupBy(group_column, "length").agg(count("*").alias("n"))
    window = Window.partitionBy(group_column)
    cumulative = histogram.withColumns(
        {
            "n_songs": F.sum("n").over(window),
            "n_too_long": F.sum(
                when(col("length") >= limit, col("n")).otherwise(0)
            ).over(window),
            "up_to": F.sum("n").over(window.orderBy("length")),
        }
    )
    quantiles = cumulative.withColumn("pct", explode(lit(list(percentiles))))
    quantiles = quantiles.filter(
        "100 * (up_to - n) < pct * n_songs AND pct * n_songs <= 100 * up_to"
    )
    return quantiles.select(
        group_column,
        "pct",
        "n_songs",
        "n_too_long",
        col("length").alias("approx_length"),
    )
