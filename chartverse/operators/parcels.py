"""Shuffle large numbers of narrow integer rows as compressed, packed batches.

Shuffling such rows individually costs several times the size of their values. Instead, each task packs the
rows of each bucket in a columnar layout, and Spark shuffles the packed batches. Each bucket is then read by a
single task in chunks of bounded size.
"""

import math
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod, xxhash64

from chartverse.session import parallelism

PACKED_BATCH_SCHEMA = "bucket int, n_rows bigint, content binary"

_SLAB_ROWS = 300_000
_BUCKET_ROWS = 500_000


def bucket_count(spark: SparkSession, n_rows: int) -> int:
    """Return a bucket count large enough to use all cores and fit each bucket's distinct rows in one task."""
    return max(parallelism(spark), math.ceil(n_rows / _BUCKET_ROWS))


def _slabs(arrays: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    """Concatenate consecutive (columns, rows) arrays, yielding a chunk at `_SLAB_ROWS` rows or end of input."""
    buffer, n_rows = [], 0
    for array in arrays:
        buffer.append(array)
        n_rows += array.shape[1]
        if n_rows >= _SLAB_ROWS:
            chunk, buffer, n_rows = np.hstack(buffer), [], 0
            yield chunk
    if n_rows:
        yield np.hstack(buffer)


def pack(columns: Iterable[np.ndarray], buckets: np.ndarray) -> pa.RecordBatch:
    """Build one packed batch per bucket. Bytes are grouped by significance, since high-order bytes rarely vary."""
    order = buckets.argsort(kind="stable")
    bucket_ids, offsets, row_counts = np.unique(
        buckets[order], return_index=True, return_counts=True
    )
    parts = np.split(
        np.array([column[order] for column in columns], "<i8")[..., None].view("u1"),
        offsets[1:],
        axis=1,
    )
    payloads = [
        pa.compress(part.swapaxes(1, 2).tobytes(), "zstd", asbytes=True)
        for part in parts
    ]
    return pa.record_batch(
        {
            "bucket": bucket_ids.astype(np.int32),
            "n_rows": row_counts,
            "content": payloads,
        }
    )


def unpack_batches(
    packed_batches: Iterable[pa.RecordBatch], names: Sequence[str]
) -> Iterator[pa.Table]:
    """Decode `packed_batches` into Arrow tables, one per chunk, with the given column `names`."""

    def decode_columns(n_rows: int, payload: pa.Scalar) -> np.ndarray:
        byte_planes = np.frombuffer(
            pa.decompress(payload.as_buffer(), 8 * len(names) * n_rows, "zstd"), "u1"
        )
        values = np.zeros((len(names), n_rows), "<i8")
        byte_view = values[..., None].view("u1")
        byte_planes = byte_planes.reshape(len(names), 8, n_rows)
        for column, byte in np.argwhere(byte_planes.any(axis=2)).tolist():
            byte_view[column, :, byte] = byte_planes[column, byte]
        return values

    arrays = (
        decode_columns(*row)
        for batch in packed_batches
        for row in zip(batch["n_rows"].to_pylist(), batch["content"])
    )
    return (pa.table(list(chunk), list(names)) for chunk in _slabs(arrays))


def pack_rows(df: DataFrame, keys: Sequence[str], n_buckets: int) -> DataFrame:
    """Pack rows of non-null integers into compressed batches, hash-bucketed by `keys`."""

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _slabs(
            np.array([column.to_numpy() for column in batch.columns])
            for batch in batches
        ):
            yield pack(chunk[:-1], chunk[-1])

    bucket = pmod(
        xxhash64(*(col(key).cast("bigint") for key in keys)), lit(n_buckets)
    ).cast("int")
    return df.withColumn("bucket", bucket).mapInArrow(
        pack_partition, PACKED_BATCH_SCHEMA
    )


def repartition_by_bucket(packed_df: DataFrame, n_buckets: int) -> DataFrame:
    """Repartition packed batches into one partition per bucket."""
    return packed_df.repartitionById(n_buckets, "bucket")


def unpack_rows(packed_df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Unpack `packed_df` into rows of bigint columns with the given `names`."""

    def unpack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in unpack_batches(batches, names):
            yield from chunk.to_batches(2**15)

    return packed_df.mapInArrow(
        unpack_partition, ", ".join(f"{name} bigint" for name in names)
    )
