"""Training data for sequence models: train/test splits, shuffled token streams and input/target windows.

A *stream* is never collected into a single value. It consists of the `song_blocks` of a split, each with its
`stream_pos` and the `stream_length`. Windows are assembled from slices of these blocks.
"""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_join,
    bround,
    col,
    element_at,
    explode,
    flatten,
    floor,
    get,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    transform,
    when,
)

from chartverse.functions.seeded import DEFAULT_SEED, seeded_hash
from chartverse.operators.ordering import Order, with_positions
from chartverse.operators.sequences import collect_in_order, summarize_song_blocks
from chartverse.operators.sizing import Sized, measure
from chartverse.operators.vocabulary import decode_tokens

TRAIN, TEST = "train", "test"

# Fraction of songs used for training, windows per batch, and tokens per window.
TRAIN_SHARE = 0.9
BATCH_SIZE = 16
WINDOW = 200


def stratified_split(
    songs: DataFrame,
    corpus: DataFrame,
    by: str = "song_decade",
    ratio: float = TRAIN_SHARE,
    seed: int = DEFAULT_SEED,
) -> Sized:
    """Add `in_corpus`, `n_train` and `split_name`, assigning `ratio` of each stratum's corpus songs to training.

    Counts are exact, rounded half to even. All other songs go to the test split, including those outside `corpus`.
    """
    corpus_ids = corpus.select("song_id", lit(True).alias("in_corpus"))
    flagged = measure(
        songs.join(corpus_ids, "song_id", "left").fillna({"in_corpus": False})
    )
    random_order = [seeded_hash(seed, "split", "song_id"), "song_id"]
    indexed = with_positions(
        flagged, random_order, [by], col("in_corpus").cast("int")
    ).frame
    n_train = bround(col("group_weight") * lit(Decimal(str(ratio)))).cast("bigint")
    split_name = when(
        col("in_corpus") & (col("weight_before") < n_train), TRAIN
    ).otherwise(TEST)
    return flagged.reshaped(
        indexed.select(
            *flagged.frame.columns,
            n_train.alias("n_train"),
            split_name.alias("split_name")
        )
    )


def split_tokens(df: DataFrame, split: Sized, split_name: str) -> DataFrame:
    """Filter tokens or blocks to the songs in the given split."""
    return df.join(
        split.hinted().filter(col("split_name") == split_name), "song_id", "left_semi"
    )


def assign_stream_offsets(songs: Sized, order: Order, by: Sequence[str] = ()) -> Sized:
    """Add `song_order`, `start_pos` and `stream_length` for songs concatenated into one stream per `by` group."""
    indexed = with_positions(songs, order, by, col("n_tokens"))
    renames = {
        "position": "song_order",
        "weight_before": "start_pos",
        "group_weight": "stream_length",
    }
    return songs.reshaped(indexed.frame.drop("group_rows").withColumnsRenamed(renames))


def shuffle_documents(split: Sized, seed: int = DEFAULT_SEED) -> Sized:
    """Assign stream offsets to the songs of each split in a seeded random order."""
    return assign_stream_offsets(
        split, [seeded_hash(seed, "shuffle", "song_id"), "song_id"], ["split_name"]
    )


def block_stream(
    blocks: DataFrame, song_offsets: Sized, by: Sequence[str] = ()
) -> DataFrame:
    """Return the non-empty blocks with their stream positions, using offsets from `assign_stream_offsets`."""
    starts = song_offsets.hinted().select("song_id", *by, "start_pos", "stream_length")
    joined = blocks.filter(size("token_ids") > 0).join(starts, "song_id")
    return joined.withColumn("stream_pos", col("start_pos") + col("song_offset")).drop(
        "start_pos"
    )


def stream_by_id(blocks: DataFrame) -> DataFrame:
    """Build a single stream of all songs, ordered by `song_id`."""
    return block_stream(
        blocks,
        assign_stream_offsets(measure(summarize_song_blocks(blocks)), ["song_id"]),
    )


def token_stream(stream: DataFrame) -> DataFrame:
    """Explode a stream into one row per token. Its blocks must include `token_nums`."""
    exploded = stream.select("*", posexplode("token_ids").alias("index", "token_id"))
    return exploded.select(
        (col("stream_pos") + col("index")).alias("stream_pos"),
        "song_id",
        get("token_nums", col("index")).alias("token_num"),
        "token_id",
    )


def _join_slices(overlaps: DataFrame, keys: Sequence[str], length: int) -> DataFrame:
    """Build each window's input `x` and target `y` from blocks paired with an overlapping window's `start_pos`."""
    offset = (col("start_pos") - col("stream_pos")).cast("int")
    chunk = F.slice(
        "token_ids", greatest(offset, lit(0)) + 1, length + 1 + least(offset, lit(0))
    )
    windows = overlaps.groupBy(*keys, "start_pos").agg(
        flatten(collect_in_order(chunk, "stream_pos")).alias("ids")
    )
    return windows.withColumns(
        {"x": F.slice("ids", 1, length), "y": F.slice("ids", 2, length)}
    ).drop("ids")


def sequence_windows(
    stream: DataFrame, starts: Sized, length: int = WINDOW
) -> DataFrame:
    """Return a window per row of `starts`: `x` holds `length` ids from `start_pos`, and `y` is shifted ahead by one.

    Starts and blocks are bucketed into pages of `length` positions, which turns the range join into an equi-join.
    """
    first = col("stream_pos") - length
    last = col("stream_pos") + size("token_ids") - 1
    paged_blocks = stream.withColumn(
        "page", explode(sequence(floor(first / length), floor(last / length)))
    )
    paged_starts = starts.hinted().withColumn("page", floor(col("start_pos") / length))
    overlaps = paged_blocks.join(paged_starts, "page").filter(
        col("start_pos").between(first, last)
    )
    return _join_slices(
        overlaps, [name for name in starts.frame.columns if name != "start_pos"], length
    )


def random_windows(
    stream: DataFrame,
    n_steps: int,
    lanes: int = BATCH_SIZE,
    length: int = WINDOW,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Sample `lanes` windows per step from one stream, drawing start positions uniformly with replacement."""
    n_starts = stream.agg(
        (F.max("stream_length") - length - 1).alias("n_starts")
    ).filter("n_starts > 0")
    sampled_starts = (
        n_starts.withColumn("step_num", explode(sequence(lit(0), lit(n_steps - 1))))
        .withColumn("lane", explode(sequence(lit(0), lit(lanes - 1))))
        .withColumn(
            "start_pos",
            pmod(seeded_hash(seed, "window", "step_num", "lane"), col("n_starts")),
        )
    )
    return sequence_windows(stream, measure(sampled_starts.drop("n_starts")), length)


def lane_batches(
    stream: DataFrame,
    by: Sequence[str] = (),
    lanes: int = BATCH_SIZE,
    length: int = WINDOW,
) -> DataFrame:
    """Split each stream into batches of `lanes` windows, with each lane contiguous across batches.

    The last id has no target, and any incomplete final batch is dropped.
    """
    n_batches = floor((col("stream_length") - 1) / (lanes * length))
    first = col("stream_pos") - 1
    last = col("stream_pos") + size("token_ids") - 1
    window_index = col("window")
    overlaps = (
        stream.withColumn(
            "window", explode(sequence(floor(first / length), floor(last / length)))
        )
        .filter((window_index >= 0) & (window_index < n_batches * lanes))
        .withColumns(
            {
                "batch_num": window_index % n_batches,
                "lane": floor(window_index / n_batches).cast("int"),
                "start_pos": window_index * length,
            }
        )
    )
    return _join_slices(overlaps, [*by, "batch_num", "lane"], length)


def malformed_windows(windows: DataFrame, length: int = WINDOW) -> DataFrame:
    """Return the windows whose input or target does not contain exactly `length` ids."""
    return windows.filter((size("x") != length) | (size("y") != length)).drop("x", "y")


def decode_sequences(
    df: DataFrame, keys: Sequence[str], token_ids: Column, vocabulary: Sized
) -> DataFrame:
    """Decode each `token_ids` array, returning `keys` and `tokens`. The `keys` must uniquely identify a row."""
    if vocabulary.is_small:
        token_lookup = vocabulary.frame.agg(
            collect_in_order("token", "token_id")
        ).scalar()
        tokens = transform(token_ids, lambda token_id: get("names", token_id))
        return df.withColumn("names", token_lookup).select(
            *keys, tokens.alias("tokens")
        )
    decoded = decode_tokens(
        df.select(*keys, posexplode(token_ids).alias("index", "token_id")), vocabulary
    )
    return decoded.groupBy(*keys).agg(
        collect_in_order("token", "index").alias("tokens")
    )


def decode_windows(
    windows: DataFrame, keys: Sequence[str], vocabulary: Sized
) -> DataFrame:
    """Decode each window's input as `x_text` and its last target as `next_token`."""
    decoded = decode_sequences(
        windows, keys, array_append("x", element_at("y", -1)), vocabulary
    )
    x_text = array_join(F.slice("tokens", 1, size("tokens") - 1), " ")
    return decoded.select(
        *keys, x_text.alias("x_text"), element_at("tokens", -1).alias("next_token")
    )
