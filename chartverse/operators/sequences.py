"""Represent songs as ordered token sequences.

The token table is the largest table, so its rows are never shuffled individually. They are aggregated
into *blocks*, each holding one song's token ids for a range of 4,096 positions. A typical song fits in
one block. An oversized, incorrectly fetched text is split into many blocks, which are distributed across
the cluster like any other rows. Streams, windows and n-grams are all derived from blocks.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    first,
    flatten,
    get,
    lit,
    min_by,
    posexplode,
    reverse,
    row_number,
    shiftright,
    size,
    sort_array,
    struct,
    when,
)

from chartverse.operators.sizing import Sized, measure
from chartverse.operators.vocabulary import encode_tokens
from chartverse.scratch import store

_RUN_LENGTH = 2**5
_BLOCK_BITS = 12
_BLOCK_KEYS = ["song_id", "block_num"]


def collect_in_order(value: Column | str, order_by: Column | str) -> Column:
    """Collect a group's values into an array sorted by `order_by`. The group must be of bounded size."""
    value = col(value) if isinstance(value, str) else value
    return sort_array(collect_list(struct(order_by, value.alias("value"))))["value"]


def _block_num(position_col: str) -> Column:
    return shiftright(position_col, _BLOCK_BITS).alias("block_num")


def assemble_text(tokens: DataFrame, keys: Sequence[str] = ("song_id",)) -> DataFrame:
    """Group by `keys`, concatenating the non-null tokens in order as `lyrics` and counting them as `n_tokens`."""
    text = when(
        count("token") > 0, array_join(collect_in_order("token", "token_num"), " ")
    )
    block_texts = tokens.groupBy(*keys, _block_num("token_num")).agg(
        text.alias("text"), count("token").alias("n_tokens")
    )
    return block_texts.groupBy(*keys).agg(
        array_join(collect_in_order("text", "block_num"), " ").alias("lyrics"),
        F.sum("n_tokens").alias("n_tokens"),
    )


def song_summaries(tokens: DataFrame) -> DataFrame:
    """Return each song's decade, taken from its first row, and its non-null token count."""
    return tokens.groupBy("song_id").agg(
        min_by("song_decade", "token_num").alias("song_decade"),
        count("token").alias("n_tokens"),
    )


def _runs(encoded: DataFrame) -> DataFrame:
    """Aggregate each song's short runs of positions into ordered `token_ids` and `token_nums` arrays.

    Collecting tokens into lists would force Spark to sort them all. Pivoting to one slot per position lets
    a hash aggregate order them instead, so only the much smaller set of runs is shuffled and sorted.
    """
    slots_sql = ", ".join(
        f"max(token_id) FILTER (WHERE slot = {slot})" for slot in range(_RUN_LENGTH)
    )
    return (
        encoded.selectExpr("*", f"token_num & {_RUN_LENGTH - 1} AS slot")
        .groupBy("song_id", expr("token_num - slot AS run_start"))
        .agg(
            expr("min_by(song_decade, slot) AS song_decade"),
            expr(f"array({slots_sql}) AS slots"),
        )
        .selectExpr(
            "* EXCEPT (slots)",
            "array_compact(slots) AS token_ids",
            "array_compact(transform(slots, (id, slot) -> if(id IS NULL, NULL, run_start + slot))) AS token_nums",
        )
    )


def song_blocks(
    tokens: DataFrame,
    vocabulary: Sized,
    keep_numbers: bool = False,
    max_context: int = 2,
) -> DataFrame:
    """Encode songs into blocks and write them to shared scratch storage. Each row has:

    - `song_id`, `block_num`, and `token_ids`, the ids of its non-null tokens in order;
    - `token_nums`, their positions, if `keep_numbers` is set;
    - `song_decade` and `n_tokens` of the whole song, as in `song_summaries`;
    - `starts_song`, whether this is the song's first block;
    - `song_offset`, the number of token ids in the song's earlier blocks;
    - `recent_ids`, the last `max_context` of those ids, most recent first.
    """
    runs = _runs(
        encode_tokens(
            tokens.select("song_id", "song_decade", "token_num", "token"), vocabulary
        )
    )
    array_cols = ["token_ids", "token_nums"] if keep_numbers else ["token_ids"]
    aggregated = runs.groupBy("song_id", _block_num("run_start")).agg(
        min_by("song_decade", "run_start").alias("song_decade"),
        *(
            flatten(collect_in_order(name, "run_start")).alias(name)
            for name in array_cols
        ),
    )
    blocks = measure(aggregated, store, any_cut="bool_or(block_num != 0)")
    if blocks.metrics["any_cut"]:
        return blocks.frame.drop("song_decade").join(
            measure(_links(blocks.frame, max_context)).hinted(), _BLOCK_KEYS
        )
    return blocks.frame.withColumns(
        {
            "n_tokens": size("token_ids").cast("bigint"),
            "starts_song": lit(True),
            "song_offset": lit(0).cast("bigint"),
            "recent_ids": array().cast("array<int>"),
        }
    )


def _links(blocks: DataFrame, max_context: int) -> DataFrame:
    """Compute each block's song metadata and context. Positions are 32-bit, so a song has at most 2**20 blocks."""
    block_summaries = blocks.select(
        *_BLOCK_KEYS,
        "song_decade",
        size("token_ids").alias("size"),
        F.slice(reverse("token_ids"), 1, max_context).alias("tail"),
    )
    running_window = Window.partitionBy("song_id").orderBy("block_num")
    song_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    # Partition empty blocks separately, so that each block in the window frame contributes at least one id.
    lag_window = (
        Window.partitionBy("song_id", col("size") > 0)
        .orderBy("block_num")
        .rowsBetween(-max_context, -1)
    )
    return block_summaries.select(
        *_BLOCK_KEYS,
        first("song_decade").over(running_window).alias("song_decade"),
        F.sum("size").over(song_window).alias("n_tokens"),
        (row_number().over(running_window) == 1).alias("starts_song"),
        (F.sum("size").over(running_window) - col("size")).alias("song_offset"),
        F.slice(
            flatten(reverse(collect_list("tail").over(lag_window))), 1, max_context
        ).alias("recent_ids"),
    )


def summarize_song_blocks(blocks: DataFrame) -> DataFrame:
    """Derive `song_summaries` from the output of `song_blocks` without rescanning the tokens."""
    return blocks.filter("starts_song").select("song_id", "song_decade", "n_tokens")


def assemble_songs(blocks: DataFrame) -> DataFrame:
    """Return each song's `token_ids` as a single array. Only multi-block songs are shuffled."""
    is_whole_song = size("token_ids") == col("n_tokens")
    has_ids = size("token_ids") > 0
    merged_ids = flatten(collect_in_order("token_ids", "block_num")).alias("token_ids")
    long_songs = (
        blocks.filter(~is_whole_song & has_ids).groupBy("song_id").agg(merged_ids)
    )
    return (
        blocks.filter(is_whole_song & (has_ids | col("starts_song")))
        .select("song_id", "token_ids")
        .union(long_songs)
    )


def ngrams(
    blocks: DataFrame, context_cols: Sequence[str], *keep_cols: str
) -> DataFrame:
    """Return one row per token with `keep_cols`, the preceding ids as `context_cols` (oldest first), and `token_id`.

    Contexts never cross song boundaries and are null at the start of a song. The blocks must have been built
    with a `max_context` of at least `len(context_cols)`.
    """
    index = col("index")
    context_ids = [
        coalesce(
            get("token_ids", index - lag), get("recent_ids", lag - index - 1)
        ).alias(name)
        for name, lag in zip(context_cols, range(len(context_cols), 0, -1))
    ]
    exploded = blocks.select("*", posexplode("token_ids").alias("index", "token_id"))
    return exploded.select(*keep_cols, *context_ids, "token_id")
