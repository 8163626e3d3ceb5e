"""Word and token counts, vocabulary selection and token id assignment.

Words come from the prepared lyrics, and their cardinality grows with the corpus. Tokens are the
model input, one row per occurrence. All counts are partially aggregated before the shuffle, so
even the most frequent word shuffles only one row per task.
"""

import math
from collections.abc import Iterator, Mapping

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    get,
    posexplode_outer,
    row_number,
    size,
    sort_array,
    struct,
    when,
)

from chartverse.functions.text import MARKERS, PLACEHOLDER, split_tokens
from chartverse.operators.heavy_hitters import HeavyHitters
from chartverse.operators.joins import skew_safe_join
from chartverse.operators.ordering import Order, top_per_group, with_positions
from chartverse.operators.sizing import Sized, measure
from chartverse.scratch import materialize

# Model vocabulary size, including the three markers but excluding the placeholder.
KEPT_WORDS = 1000

_BOUND_SAMPLE = 0.01


def word_counts(prepared: DataFrame, *by: str) -> DataFrame:
    """Return the count `n` of each `word` in the prepared lyrics, including markers."""
    words = prepared.select(*by, explode(split_tokens(col("prepped"))).alias("word"))
    return words.groupBy(*by, "word").agg(count("*").alias("n"))


def word_and_song_counts(prepared: DataFrame) -> DataFrame:
    """Return `word_counts` with each word's document frequency as `n_songs`."""
    # Once a song's words are sorted, a word's first occurrence is the one that differs from its predecessor.
    songs = prepared.select(sort_array(split_tokens(col("prepped"))).alias("words"))
    words = songs.select(
        "words", posexplode_outer("words").alias("index", "word")
    ).dropna(subset="word")
    is_first_occurrence = ~col("word").eqNullSafe(get("words", col("index") - 1))
    return words.groupBy("word").agg(
        count("*").alias("n"), count_if(is_first_occurrence).alias("n_songs")
    )


def _is_marker() -> Column:
    return col("word").isin(*MARKERS)


def kept_words(counts: DataFrame, vocab_size: int = KEPT_WORDS) -> DataFrame:
    """Select up to `vocab_size` words for the model vocabulary: the markers plus the most frequent other words."""
    order = [_is_marker().desc(), desc("n"), "word"]
    top = counts.orderBy(*order).limit(vocab_size).withColumn("is_marker", _is_marker())
    # Each marker's slot stays reserved even if the marker never occurs.
    rank = row_number().over(Window.partitionBy("is_marker").orderBy(*order))
    return (
        top.withColumn("place", rank)
        .filter(f"is_marker OR place <= {vocab_size - len(MARKERS)}")
        .select("word")
    )


def ranked_words(counts: DataFrame, vocab_size: int = KEPT_WORDS) -> DataFrame:
    """Return all `word_counts` with their `word_rank` and a flag for membership in `kept_words`."""
    indexed = with_positions(
        measure(counts), [desc("n"), "word"], weight=(~_is_marker()).cast("int")
    )
    in_vocab = _is_marker() | (col("weight_before") < vocab_size - len(MARKERS))
    return indexed.frame.select(
        "word", "n", (col("position") + 1).alias("word_rank"), in_vocab.alias("kept")
    )


def frequent_words(
    prepared: DataFrame, k: int = KEPT_WORDS, error: float = 5e-5
) -> DataFrame:
    """Estimate the `k` most frequent words in one pass, undercounting by at most `error` times the total word count.

    Each task holds and emits one `HeavyHitters` sketch of max(`k`, 1 / `error`) words, regardless of its input
    size. Spark then sums the partial counts by word.
    """
    capacity = max(k, math.ceil(1 / error))

    def sketch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sketch = HeavyHitters.of(pa.array([], pa.string()), capacity)
        for batch in batches:
            words = pc.split_pattern(batch["prepped"], " ").flatten()
            sketch = sketch.merged(
                HeavyHitters.of(words.filter(pc.not_equal(words, "")), capacity)
            )
        yield from sketch.counters.select(["word", "n"]).to_batches()

    partial_counts = prepared.select("prepped").mapInArrow(
        sketch_partition, "word string, n bigint"
    )
    top = measure(
        partial_counts.groupBy("word")
        .agg(F.sum("n").alias("n"))
        .orderBy(desc("n"), "word")
        .limit(k)
    )
    ranked = with_positions(top, [desc("n"), "word"]).frame
    return ranked.select(
        (col("position") + 1).cast("int").alias("word_rank"),
        "word",
        col("n").alias("approx_n"),
    )


def reduce_to_vocab(
    prepared: DataFrame, vocabulary: list[str], oov_token: str = PLACEHOLDER
) -> DataFrame:
    """Replace out-of-vocabulary words in each song's text with `oov_token`, without exploding rows."""
    # One SQL IN list is much faster to build than a thousand Column objects, and hex literals need no escaping.
    in_list = (
        ", ".join(f"string(X'{word.encode().hex()}')" for word in vocabulary) or "NULL"
    )
    words = prepared.select("song_id", split_tokens(col("prepped")).alias("words"))
    return words.withColumn(
        "words", expr(f"transform(words, word -> if(word IN ({in_list}), word, NULL))")
    ).select(
        "song_id",
        array_join("words", " ", oov_token).alias("reduced_text"),
        size("words").cast("bigint").alias("n_words"),
        size(F.filter("words", lambda word: word.isNull()))
        .cast("bigint")
        .alias("n_replaced"),
    )


def bag_of_words(tokens: DataFrame, *keys: str) -> DataFrame:
    """Return the count `n` of each non-null `token`, grouped by `keys`."""
    return (
        tokens.filter(col("token").isNotNull())
        .groupBy(*keys, "token")
        .agg(count("*").alias("n"))
    )


def top_words(tokens: DataFrame, levels: Mapping[str, str], k: int) -> DataFrame:
    """Return the `k` most frequent non-special tokens and their shares for each value of each level, in one pass."""
    columns = list(levels.values())
    keys = ["level_name", "level_value"]
    words = tokens.filter(~col("token").isin(*MARKERS, PLACEHOLDER))
    counts = words.groupingSets(
        [[column, "token"] for column in columns], *columns, "token"
    ).count()
    # In each grouping set, only that level's column can be non-null.
    counts = counts.dropna(how="all", subset=columns).select(
        coalesce(
            *(when(col(column).isNotNull(), name) for name, column in levels.items())
        ).alias("level_name"),
        coalesce(*(col(column).cast("string") for column in columns)).alias(
            "level_value"
        ),
        "token",
        col("count").alias("n"),
    )
    counts = materialize(counts)
    totals = counts.groupBy(*keys).agg(F.sum("n").alias("total"))
    top = top_per_group(counts, keys, [desc("n"), "token"], k, "word_rank").join(
        totals, keys
    )
    return top.select(
        *keys, "word_rank", "token", "n", (col("n") / col("total")).alias("share")
    )


def assign_token_ids(entries: DataFrame, order: Order) -> Sized:
    """Build a vocabulary from a table with one row per `token` by adding a zero-based `token_id` in `order`."""
    table = measure(entries)
    indexed = with_positions(table, order).frame
    return table.reshaped(
        indexed.select(*entries.columns, col("position").cast("int").alias("token_id"))
    )


def frequency_vocab(tokens: DataFrame) -> Sized:
    """Return each `token` with its count `n` and a zero-based `token_id`, assigned by descending count."""
    return assign_token_ids(bag_of_words(tokens), [desc("n"), "token"])


def bag_vocab(token_counts: DataFrame) -> Sized:
    """Build the `frequency_vocab` from pre-aggregated `bag_of_words` counts."""
    return assign_token_ids(
        token_counts.groupBy("token").agg(F.sum("n").alias("n")), [desc("n"), "token"]
    )


def first_seen_vocab(tokens: DataFrame) -> Sized:
    """Return each `token` with its first occurrence and a zero-based `token_id`, assigned in that order."""
    non_null = tokens.select("token", "song_id", "token_num").filter(
        col("token").isNotNull()
    )
    # A min over strings forces a sort-based aggregate. A token's minimum song_id in a sample is an upper bound
    # on its true minimum, so filtering on it first prunes nearly all rows without changing the result.
    bounds = measure(
        non_null.sample(_BOUND_SAMPLE, seed=0)
        .groupBy("token")
        .agg(F.min("song_id").alias("bound"))
    )
    candidates = skew_safe_join(non_null, bounds, ["token"], "left").filter(
        "bound IS NULL OR song_id <= bound"
    )
    position = struct(
        col("song_id").alias("first_song_id"), col("token_num").alias("first_token_num")
    )
    first_seen = candidates.groupBy("token").agg(F.min(position).alias("place"))
    return assign_token_ids(
        first_seen.select("token", "place.*"), ["first_song_id", "first_token_num"]
    )


def encode_tokens(tokens: DataFrame, vocabulary: Sized) -> DataFrame:
    """Add `token_id`; it is null for a null or unknown `token`."""
    return skew_safe_join(
        tokens, vocabulary.select("token", "token_id"), ["token"], "left"
    )


def decode_tokens(token_ids: DataFrame, vocabulary: Sized) -> DataFrame:
    """Add `token`; it is null for a null or unknown `token_id`."""
    return skew_safe_join(
        token_ids, vocabulary.select("token", "token_id"), ["token_id"], "left"
    )
