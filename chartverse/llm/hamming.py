"""A Hamming join of b-bit MinHash signatures using multi-index hashing (Norouzi et al., 2012).

The distance between two signatures is the number of b-bit hashes in which they differ. Each signature is split
into m chunks. By the pigeonhole principle, two signatures less than m (e + 1) apart differ in at most e hashes of
some chunk. Each chunk is therefore indexed once for every way to mask e of its hashes, which guarantees that
every pair within the radius shares an index key.
"""

import itertools
import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lit, posexplode, xxhash64

from chartverse.llm.expressions import literal_array
from chartverse.llm.groups import skew_join, settle
from chartverse.llm.linking import CandidateFilter, Splitter, link_groups
from chartverse.scratch import store

_CHUNK_BITS = 63


@dataclass(frozen=True)
class SignatureLayout:
    """The layout of a signature: `n_chunks` integers, each packing `chunk_length` hashes of `bits` bits."""

    bits: int
    chunk_length: int
    n_chunks: int
    chunk_errors: int
    radius: int

    def __post_init__(self):
        if self.radius >= self.n_chunks * (self.chunk_errors + 1):
            raise ValueError(
                "The chunks are too few to guarantee all pairs within the radius."
            )

    @staticmethod
    def for_similarity(
        threshold: float,
        *,
        min_hashes: int = 128,
        bits: int = 10,
        chunk_errors: int = 1,
        miss_rate: float = 1e-6,
    ) -> "SignatureLayout":
        """Return the layout with the longest, and therefore most selective, chunks for a Jaccard `threshold`.

        Uses the smallest radius for which a pair exactly at the threshold has a false negative probability of
        at most `miss_rate`. That probability drops sharply for more similar pairs.
        """
        p_diff = (1 - threshold) * (1 - 2.0**-bits)
        for chunk_length in range(_CHUNK_BITS // bits, chunk_errors, -1):
            n_chunks = math.ceil(min_hashes / chunk_length)
            n = n_chunks * chunk_length
            cdf = itertools.accumulate(
                math.comb(n, d) * p_diff**d * (1 - p_diff) ** (n - d)
                for d in range(n + 1)
            )
            radius = next(
                (
                    distance
                    for distance, prob in enumerate(cdf)
                    if prob >= 1 - miss_rate
                ),
                n,
            )
            if radius < n_chunks * (chunk_errors + 1):
                return SignatureLayout(
                    bits, chunk_length, n_chunks, chunk_errors, radius
                )
        raise ValueError(
            f"No layout of {bits}-bit hashes finds pairs with a similarity of {threshold}."
        )

    @property
    def n_hashes(self) -> int:
        return self.n_chunks * self.chunk_length

    def pack(self, hashes: np.ndarray) -> np.ndarray:
        """Pack the low bits of each row of `n_hashes` hashes into one signature."""
        low_bits = (
            (hashes & (2**self.bits - 1))
            .astype(np.int64)
            .reshape(-1, self.n_chunks, self.chunk_length)
        )
        return (low_bits << self._shifts()).sum(axis=2)

    def error_masks(self) -> list[int]:
        """Return one bitmask per combination of `chunk_errors` hashes in a chunk, selecting all the other hashes."""
        hash_masks = [(2**self.bits - 1) << shift for shift in self._shifts().tolist()]
        return [
            sum(hash_masks) - sum(excluded)
            for excluded in itertools.combinations(hash_masks, self.chunk_errors)
        ]

    def within_radius(
        self, batch: pa.RecordBatch
    ) -> Callable[[int, np.ndarray], np.ndarray]:
        """Return a predicate that checks which other rows have a `signature` within the radius of a given row's."""
        chunks = batch["signature"].flatten().to_numpy()
        hashes = (chunks[:, None] >> self._shifts() & (2**self.bits - 1)).reshape(
            batch.num_rows, self.n_hashes
        )
        hashes = hashes.astype(np.min_scalar_type(2**self.bits - 1))
        return (
            lambda row, others: (hashes[others] != hashes[row]).sum(
                axis=1, dtype=np.int32
            )
            <= self.radius
        )

    def _shifts(self) -> np.ndarray:
        return np.arange(self.chunk_length) * self.bits


def build_index_keys(signatures: DataFrame, layout: SignatureLayout) -> DataFrame:
    """Build the multi-index entries (`key`, `node`), one per chunk and error mask."""
    chunks = signatures.select("node", posexplode("signature").alias("place", "chunk"))
    masked = chunks.withColumn(
        "mask", explode(literal_array(layout.error_masks(), "bigint"))
    )
    return masked.select(
        xxhash64("place", "mask", col("chunk").bitwiseAND(col("mask"))).alias("key"),
        "node",
    )


def hamming_components(
    signatures: DataFrame,
    layout: SignatureLayout,
    block_rows: int,
    pruning: tuple[CandidateFilter, Splitter] | None = None,
) -> DataFrame:
    """Return the `connected_components` of all pairs of materialized (`node`, `signature`) rows within the radius.

    Pass `pruning` to exclude unneeded candidate pairs, which reduces the work in large buckets.
    """
    # Range-partition by key and node so that even a single hot bucket is spread across many tasks.
    sorted_keys = (
        build_index_keys(signatures, layout)
        .repartitionByRange("key", "node")
        .sortWithinPartitions("key")
    )
    entries = store(
        sorted_keys.mapInArrow(_drop_singleton_keys, sorted_keys.schema), "index"
    )
    buckets = entries.groupBy("key").agg(
        count("*").alias("n_rows"), F.min("node").alias("group")
    )
    # Similar signatures share most of their keys, so buckets with the same minimum node are searched as one group.
    members = (
        skew_join(entries, settle(buckets.filter(col("n_rows") > 1)), "key")
        .select("group", "node")
        .distinct()
    )
    return link_groups(
        members.withColumn("load", lit(1 / block_rows)),
        signatures,
        layout.within_radius,
        pruning,
    )


def _drop_singleton_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Drop sorted entries with a unique key. Keep each batch's first and last rows, as keys may span batches."""
    for batch in batches:
        keys = batch["key"].to_numpy()
        same_key = np.concatenate([[True], keys[1:] == keys[:-1], [True]])
        yield batch.filter(same_key[1:] | same_key[:-1])
