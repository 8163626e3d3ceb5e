"""Near-duplicate detection using b-bit MinHash, a multi-index Hamming join and exact Jaccard verification.

Documents with identical shingle sets are deduplicated first. The Hamming join then clusters the rest into
candidate groups of similar signatures, and full shingle sets are compared only within a group. Pages built from
one template can form a large group without being near-duplicates. Counting the shingles unique to each page
prunes most of them at linear cost with no false negatives, and `crowds` splits the rest into smaller groups.
"""

import functools
import re
from collections.abc import Callable
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    xxhash64,
)

from chartverse.functions.seeded import DEFAULT_SEED
from chartverse.llm.characters import (
    CodePointBuffer,
    WordSpans,
    chunked_udf,
    count_values,
    lengths_to_offsets,
    iter_passages,
    splitmix64,
    to_strings,
)
from chartverse.llm.crowds import split_crowds
from chartverse.llm.documents import WHITESPACE, filter_by_ids
from chartverse.llm.groups import skew_join, settle
from chartverse.llm.hamming import SignatureLayout, hamming_components
from chartverse.llm.linking import link_groups
from chartverse.operators.arrays import to_list_array
from chartverse.scratch import store

_BLOCK_SHINGLES = 2**19
_WORD_END = re.compile(f"[{WHITESPACE}]")
_SIGNATURE_SCHEMA = "n_shingles bigint, set_digest binary, signature array<bigint>"


def near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = 5,
    threshold: float = 0.8,
    layout: SignatureLayout | None = None,
    block_rows: int = 256,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Cluster documents whose word shingle sets have a Jaccard similarity of at least `threshold`.

    Texts are split on ASCII whitespace, and only A to Z are lowercased. A text with fewer than `shingle_words`
    words is a single shingle. A text that is null or has no words has no shingles and never matches.
    Links have no false positives, and `layout` bounds the false negative rate, by default to one in a million at
    the threshold. Each task compares blocks of about `block_rows` documents, or fewer if they are long.

    Returns per row: `doc_id`, `n_shingles`, `component_id` (the smallest `doc_id` in its connected component) and
    `kept` (whether the two IDs are equal). Duplicate rows get the same result. Different texts sharing a `doc_id`
    are each compared, and that ID may connect their clusters. Rows with a null `doc_id` are kept and not compared.
    Empty input gives empty output. Long texts are read in passages and then use about 60 bytes per word.
    """
    if shingle_words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "A shingle needs a word at least, and the threshold must be above 0 and at most 1."
        )
    layout = layout or SignatureLayout.for_similarity(threshold)
    minhash_udf = chunked_udf(
        functools.partial(_compute_minhash, shingle_words, layout, seed),
        _SIGNATURE_SCHEMA,
    )
    signatures = store(
        docs.select("doc_id", minhash_udf("text").alias("signed")).select(
            "doc_id", "signed.*"
        ),
        "signatures",
    )

    is_comparable = col("doc_id").isNotNull() & (col("n_shingles") > 0)
    grouped_by_set = signatures.filter(is_comparable).groupBy(
        "set_digest", "n_shingles", "signature"
    )
    sets = store(
        grouped_by_set.agg(F.min("doc_id").alias("node"), count("*").alias("n_rows")),
        "sets",
    )

    ratio = Fraction(str(threshold)).limit_denominator(10**6)
    sets_of = functools.partial(_build_shingle_arrays, docs, shingle_words)
    pruning = functools.partial(
        _filter_by_shingle_overlap, sets_of, sets, ratio
    ), functools.partial(split_crowds, sets_of, ratio)
    clusters = hamming_components(
        sets.select("node", "signature"), layout, block_rows, pruning
    )
    candidates = clusters.union(
        clusters.select("component", "component").distinct()
    ).toDF("node", "group")
    load = least(
        greatest(col("n_shingles") / _BLOCK_SHINGLES, lit(1 / block_rows)), lit(1.0)
    )
    members = settle(candidates.join(sets, "node").withColumn("load", load)).frame
    payloads = _build_packed_shingles(docs, members, shingle_words).join(
        members, ["node", "set_digest"]
    )
    components = link_groups(
        members.select("group", "node", "load"),
        settle(payloads.select("node", "n_shingles", "signature", "shingles")).frame,
        functools.partial(_build_similarity_matcher, layout, ratio),
        pruning,
    )

    duplicates = sets.join(components, "node", "left").filter(
        col("component").isNotNull() | (col("n_rows") > 1)
    )
    duplicates = settle(
        duplicates.select(
            "set_digest", "n_rows", coalesce("component", "node").alias("component_id")
        )
    )
    labelled = skew_join(
        signatures.filter(is_comparable), duplicates, "set_digest", "left"
    )
    component_id = coalesce("component_id", "doc_id")
    return labelled.unionByName(
        signatures.filter(~is_comparable), allowMissingColumns=True
    ).select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("doc_id")).alias("kept"),
    )


def _hash_words(texts: list[str]) -> tuple[np.ndarray, list[int]]:
    """Return the hashes of all words and the offset of each text's first word."""
    characters = CodePointBuffer(texts)
    words = WordSpans(
        characters.lowered(ascii_only=True), ~characters.are_in(" \t\n\v\f\r")
    )
    return (
        words.hashes(),
        np.searchsorted(words.starts, characters.bounds[:-1]).tolist(),
    )


def build_shingle_sets(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    """Return the sorted, distinct shingle hashes of each text in a chunk. Only the last text may be long."""
    *others, last = to_strings(texts)
    passages = (passage for _, passage in iter_passages(last, _WORD_END))
    hashes, offsets = _hash_words([*others, next(passages)])
    # ngram_hashes[n - 1][i] is the hash of the n words starting at word i.
    ngram_hashes = [
        np.concatenate([hashes, *(_hash_words([passage])[0] for passage in passages)])
    ]
    for length in range(1, shingle_words):
        ngram_hashes.append(
            splitmix64(ngram_hashes[-1][:-1]) + ngram_hashes[0][length:]
        )

    sets = []
    bounds = [*offsets, len(ngram_hashes[0])]
    for start, end in zip(bounds, bounds[1:]):
        length = max(min(end - start, shingle_words), 1)
        sets.append(
            count_values(ngram_hashes[length - 1][start : end - length + 1].copy())[0]
        )
    return sets


def _build_set_structs(
    sets: list[np.ndarray], field_name: str, values: pa.Array
) -> pa.StructArray:
    sizes = pa.array(map(len, sets), pa.int64())
    digests = pa.array(map(xxhash.xxh3_128_digest, sets), pa.binary())
    return pa.StructArray.from_arrays(
        [sizes, digests, values], ["n_shingles", "set_digest", field_name]
    )


def _compute_minhash(
    shingle_words: int, layout: SignatureLayout, seed: int, texts: pa.Array
) -> pa.StructArray:
    """Compute the size, digest and MinHash signature of each text's shingle set."""
    sets = build_shingle_sets(texts, shingle_words)
    offsets = lengths_to_offsets([*map(len, sets)])
    nonempty = np.flatnonzero(np.diff(offsets))
    shingles = splitmix64(np.concatenate(sets)).astype(np.uint32)
    multipliers, shifts = np.random.default_rng(seed).integers(
        2**32, size=(2, layout.n_hashes), dtype=np.uint32
    )
    min_hashes = np.zeros((len(sets), layout.n_hashes), np.uint32)
    for hash_index, (multiplier, shift) in enumerate(zip(multipliers | 1, shifts)):
        min_hashes[nonempty, hash_index] = np.minimum.reduceat(
            shingles * multiplier + shift, offsets[nonempty]
        )
    return _build_set_structs(
        sets, "signature", to_list_array(layout.pack(min_hashes).ravel(), len(sets))
    )


def _build_packed_shingles(
    docs: DataFrame, candidates: DataFrame, shingle_words: int
) -> DataFrame:
    """Return each candidate `node`'s `shingles` as bytes. They are recomputed because few documents need them."""

    def pack_shingles(texts: pa.Array) -> pa.StructArray:
        sets = build_shingle_sets(texts, shingle_words)
        return _build_set_structs(
            sets,
            "shingles",
            pa.array([shingles.tobytes() for shingles in sets], pa.binary()),
        )

    texts = filter_by_ids(
        docs.select("doc_id", "text"), candidates.select(col("node").alias("doc_id"))
    )
    packed = chunked_udf(
        pack_shingles, "n_shingles bigint, set_digest binary, shingles binary"
    )("text")
    shingled = texts.select(col("doc_id").alias("node"), packed.alias("packed"))
    return shingled.select(
        "node", "packed.set_digest", "packed.shingles"
    ).dropDuplicates(["node", "set_digest"])


def _build_shingle_arrays(
    docs: DataFrame, shingle_words: int, nodes: DataFrame
) -> DataFrame:
    """Return the `set_digest` and `shingles` array of every row whose `doc_id` is in `nodes`."""

    def compute_shingles(texts: pa.Array) -> pa.StructArray:
        sets = build_shingle_sets(texts, shingle_words)
        offsets = lengths_to_offsets([*map(len, sets)]).astype(np.int32)
        return _build_set_structs(
            sets,
            "shingles",
            pa.ListArray.from_arrays(offsets, np.concatenate(sets).view(np.int64)),
        )

    texts = filter_by_ids(docs.select("doc_id", "text"), nodes.toDF("doc_id"))
    shingle_set = chunked_udf(
        compute_shingles, "n_shingles bigint, set_digest binary, shingles array<bigint>"
    )("text")
    return texts.select(col("doc_id").alias("node"), shingle_set.alias("set")).select(
        "node", "set.*"
    )


def _filter_by_shingle_overlap(
    sets_of: Callable, sets: DataFrame, threshold: Fraction, nodes: DataFrame
) -> DataFrame:
    """Filter `nodes` by the fraction of each set's shingles that also occur in another set (a `CandidateFilter`).

    At Jaccard similarity t, the intersection covers at least t of the larger set and 2t / (1 + t) of the smaller.
    A set whose overlap is below the first bound cannot match, and one below the second is flagged `weak`.
    """
    nodes = settle(nodes).frame
    set_key = xxhash64("set_digest").alias("set_key")
    by_shingle = (
        sets_of(nodes)
        .select("node", set_key, explode("shingles").alias("shingle"))
        .groupBy("shingle")
    )
    bounds = by_shingle.agg(
        F.min("node").alias("node"),
        F.min("set_key").alias("set_key"),
        F.max("set_key").alias("last"),
    )
    unique_counts = (
        bounds.filter(col("set_key") == col("last"))
        .groupBy("node", "set_key")
        .agg(count("*").alias("n_own"))
    )

    stats = (
        nodes.join(sets, "node")
        .select("node", set_key, "n_shingles")
        .join(unique_counts, ["node", "set_key"], "left")
    )
    size, (numerator, denominator) = col("n_shingles"), threshold.as_integer_ratio()
    overlap = size - coalesce("n_own", lit(0))
    is_weak = (denominator + numerator) * overlap < 2 * numerator * size
    candidates = (
        stats.filter(denominator * overlap >= numerator * size)
        .groupBy("node")
        .agg(bool_and(is_weak).alias("weak"))
    )
    return settle(candidates).frame


def _build_similarity_matcher(
    layout: SignatureLayout, threshold: Fraction, rows: pa.RecordBatch
) -> Callable:
    """Build a predicate that matches one row against others by Hamming distance, then exact Jaccard similarity."""
    is_close = layout.within_radius(rows)
    sizes = rows["n_shingles"].to_numpy()
    packed = rows["shingles"]
    sets = [np.frombuffer(value.as_buffer(), np.uint64) for value in packed]
    numerator, denominator = threshold.as_integer_ratio()

    def is_match(row: int, others: np.ndarray) -> np.ndarray:
        mask = is_close(row, others)
        candidates = others[mask]
        if len(candidates):
            other_shingles = np.concatenate(
                [sets[other] for other in candidates.tolist()]
            )
            is_shared = (
                sets[row].take(np.searchsorted(sets[row], other_shingles), mode="clip")
                == other_shingles
            )
            overlap = np.add.reduceat(
                is_shared, lengths_to_offsets(sizes[candidates])[:-1], dtype=np.int64
            )
            mask[mask.nonzero()] = denominator * overlap >= numerator * (
                sizes[row] + sizes[candidates] - overlap
            )
        return mask

    return is_match
