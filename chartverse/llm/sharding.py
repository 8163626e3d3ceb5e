"""Split documents into shards of near-equal size by range partitioning on sampled split keys.

Each document gets a key whose high bits hash its text and whose low bits hash its `doc_id`, so sorting
by key gives a seeded shuffle that keeps duplicate texts adjacent. Split keys are quantiles of a
size-weighted sample. The exact size of each resulting range is then computed, and ranges that straddle
a shard boundary are resampled and subdivided until no splittable ones remain.
"""

import bisect
import itertools
import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    crc32,
    floor,
    get,
    greatest,
    length,
    shiftleft,
    shiftrightunsigned,
)

from chartverse.functions.seeded import DEFAULT_SEED, seeded_hash, seeded_uniform
from chartverse.llm.documents import text_or_empty
from chartverse.llm.expressions import let, literal_array, range_bucket
from chartverse.operators.ordering import with_positions
from chartverse.operators.sizing import Sized, measure

# Per-record overhead in bytes, in addition to the text.
RECORD_BYTES = 8

_TEXT_BITS, _COPY_BITS = 38, 24
_PIECES_PER_SHARD = 16
_MAX_PIECES = 1024
_SAMPLES_PER_PIECE = 16


@dataclass(frozen=True)
class ShardPlan:
    """The split keys (the first key of each shard after shard 0) and the keyed records they were computed from."""

    splitters: list[int]
    seed: int
    records: Sized

    def manifest(self) -> DataFrame:
        """Return `doc_id`, `size`, `text_crc32`, `shard` and `slot` (0-based position in the shard) per input row."""
        sharded_df = self.records.frame.withColumn(
            "shard", range_bucket(col("key"), self.splitters)
        )
        numbered_df = with_positions(
            self.records.reshaped(sharded_df), ["key", "doc_id"], by=["shard"]
        ).frame
        return numbered_df.select(
            "doc_id", "size", "text_crc32", "shard", col("position").alias("slot")
        )

    def write(self, docs: DataFrame, path: str) -> None:
        """Write the documents as Parquet, in slot order, to new partition directories `path/shard=<n>`.

        A large shard is written by multiple tasks; sorting its files by name gives slot order. Any existing
        `shard` column is replaced.
        """
        key = _shard_key(self.seed)
        sharded_df = docs.withColumn(
            "shard", let(key, lambda key_col: range_bucket(key_col, self.splitters))
        )
        sorted_df = sharded_df.repartitionByRange(key, "doc_id").sortWithinPartitions(
            "shard", key, "doc_id"
        )
        sorted_df.write.parquet(path, partitionBy="shard")


def plan_shards(
    docs: DataFrame,
    n_shards: int,
    *,
    tolerance: float = 0.005,
    seed: int = DEFAULT_SEED,
) -> ShardPlan:
    """Compute `n_shards` key ranges of near-equal size. A row's size is its text's UTF-8 byte length plus 8.

    Each boundary is within `tolerance` (a fraction of the target shard size) of its ideal offset, unless a single
    document or a group of duplicate texts straddles that offset, in which case it goes intact to the nearer shard.
    A group is split only if it alone exceeds the target size. Shards may be empty next to a very large document
    or when there are few rows, and all are empty for empty input. Rows with the same text and the same or null
    `doc_id` share a key and therefore a shard, but each gets its own slot.
    """
    if n_shards < 1:
        raise ValueError("There must be at least one shard.")
    text_bytes = text_or_empty().cast("binary")
    size = length(text_bytes).cast("bigint") + RECORD_BYTES
    records = measure(
        docs.select(
            "doc_id",
            _shard_key(seed).alias("key"),
            size.alias("size"),
            crc32(text_bytes).alias("text_crc32"),
        ),
        total="coalesce(sum(size), 1)",
    )
    target_size, split_keys = records.metrics["total"] / n_shards, []
    for attempt in itertools.count():
        bucketed_df = records.frame.withColumn(
            "range", range_bucket(col("key"), split_keys)
        )
        ranges = _collect_range_stats(bucketed_df)
        offsets = list(
            itertools.accumulate((key_range.size for key_range in ranges), initial=0)
        )
        split_text_hashes = {
            split_key >> _COPY_BITS
            for split_key in split_keys
            if split_key % 2**_COPY_BITS
        }
        ranges_to_split = [
            key_range
            for key_range, offset in zip(ranges, offsets)
            if _contains_shard_boundary(key_range, offset, target_size, tolerance)
            and _is_splittable(key_range, target_size, split_text_hashes)
        ]
        if not ranges_to_split:
            break
        random_col = seeded_uniform(seed, f"splitters {attempt}", "key")
        split_keys = sorted(
            {
                *split_keys,
                *_find_split_keys(
                    bucketed_df, ranges_to_split, target_size, random_col
                ),
            }
        )

    midpoints = [
        offset + key_range.size / 2 for key_range, offset in zip(ranges, offsets)
    ]
    first_keys = [
        *(key_range.low for key_range in ranges),
        2 ** (_TEXT_BITS + _COPY_BITS),
    ]
    return ShardPlan(
        [
            first_keys[bisect.bisect_left(midpoints, n * target_size)]
            for n in range(1, n_shards)
        ],
        seed,
        records,
    )


def _shard_key(seed: int) -> Column:
    text_hash = shiftrightunsigned(
        seeded_hash(seed, "shard", text_or_empty()), 64 - _TEXT_BITS
    )
    doc_id_hash = shiftrightunsigned(
        seeded_hash(seed, "shard", "doc_id"), 64 - _COPY_BITS
    )
    return shiftleft(text_hash, _COPY_BITS) + doc_id_hash


def _collect_range_stats(bucketed_df: DataFrame) -> list[Row]:
    """Collect the exact size and min/max key of each non-empty range, in key order (a few dozen rows per shard)."""
    aggregations = (
        F.sum("size").alias("size"),
        F.min("key").alias("low"),
        F.max("key").alias("high"),
    )
    return sorted(bucketed_df.groupBy("range").agg(*aggregations).collect())


def _has_one_text(key_range: Row) -> bool:
    return key_range.low >> _COPY_BITS == key_range.high >> _COPY_BITS


def _is_splittable(
    key_range: Row, target_size: float, split_text_hashes: set[int]
) -> bool:
    if not _has_one_text(key_range):
        return True
    return key_range.low < key_range.high and (
        key_range.size > target_size or key_range.low >> _COPY_BITS in split_text_hashes
    )


def _contains_shard_boundary(
    key_range: Row, offset: int, target_size: float, tolerance: float
) -> bool:
    """Return whether an ideal shard boundary falls inside the range, beyond the tolerance from both ends."""
    return (
        math.floor(offset / target_size + tolerance) + 1
        < (offset + key_range.size) / target_size - tolerance
    )


def _find_split_keys(
    bucketed_df: DataFrame,
    ranges_to_split: list[Row],
    target_size: float,
    random_col: Column,
) -> list[int]:
    """Return keys that split the given ranges into subranges of similar size."""
    ranges_by_id = {key_range.range: key_range for key_range in ranges_to_split}
    subrange_sizes = [None] * (max(ranges_by_id) + 1)
    for key_range in ranges_to_split:
        subrange_sizes[key_range.range] = key_range.size / min(
            _PIECES_PER_SHARD * math.ceil(key_range.size / target_size), _MAX_PIECES
        )
    subrange_size = get(literal_array(subrange_sizes, "double"), "range")

    # Sample each record with probability size / stride; a sampled record represents at least `stride` bytes.
    stride = subrange_size / _SAMPLES_PER_PIECE
    weight = greatest("size", stride)
    cumulative_weight = F.sum(weight).over(
        Window.partitionBy("range")
        .orderBy("key")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    is_quantile = floor(cumulative_weight / subrange_size) > floor(
        (cumulative_weight - weight) / subrange_size
    )
    sample_df = bucketed_df.filter(random_col * stride < col("size"))
    quantiles_df = sample_df.select("range", "key", is_quantile.alias("chosen")).filter(
        "chosen"
    )

    # Splitting on both sides of a quantile isolates a skewed text or large record, so every iteration makes progress.
    split_keys = []
    for range_id, key, _ in quantiles_df.collect():
        width = 1 if _has_one_text(ranges_by_id[range_id]) else 2**_COPY_BITS
        split_keys += [key - key % width, key - key % width + width]
    return split_keys
