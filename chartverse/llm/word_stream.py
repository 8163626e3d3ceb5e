"""Encode a corpus as blocks of word IDs and count the contexts of given phrases in a single pass.

Texts are tokenized once. Each block is dictionary-encoded, Spark assigns global IDs to the frequent words of each
language, and a join maps the block-local codes to those IDs, so the vocabulary never has to fit in a single task.

Most neighbours of a phrase are rare, and one row for each would be larger than the corpus. Tasks therefore
hash-partition their counts into buckets, whose number scales with the corpus, and shuffle each as a compressed blob.
"""

import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    collect_list,
    desc,
    monotonically_increasing_id,
    posexplode,
    struct,
)

from chartverse.llm.characters import (
    chunked_udf,
    iter_chunk_slices,
    count_values,
    iter_passages,
    returning_memory,
    splitmix64,
)
from chartverse.operators.joins import skew_safe_join
from chartverse.operators.ordering import with_positions
from chartverse.operators.sizing import Sized, measure
from chartverse.scratch import materialize, store_large_rows
from chartverse.session import shuffle_partitions

# Phrases never span these characters.
SEGMENT_DELIMITERS = ".,;:!?\n\v\f\r"

# Values of the `side` column returned by `WordStream.surroundings`.
BEFORE, AFTER, REST = _SIDES = range(3)

_NORMALIZATION_TABLE = bytes.maketrans(
    (ascii_uppercase + SEGMENT_DELIMITERS).encode(),
    (ascii_lowercase + "." * len(SEGMENT_DELIMITERS)).encode(),
)
_SEGMENT_END = re.compile(f"[{SEGMENT_DELIMITERS}]".encode())
_ID, _LONG = np.dtype("<i4"), np.dtype("<i8")
_GAP_ID = -1
_BLOCK_BYTES = 2**22
_KEY_BATCH_SIZE = 2**22


def _compress_ints(values: np.ndarray) -> bytes:
    """Compress small integers with a byte shuffle (grouping bytes by significance) followed by Zstandard."""
    return zstandard.compress(
        values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes(), 1
    )


def _decompress_ints(compressed: bytes, dtype: np.dtype) -> np.ndarray:
    return (
        np.frombuffer(zstandard.decompress(compressed), np.uint8)
        .reshape(dtype.itemsize, -1)
        .T.flatten()
        .view(dtype)
    )


def _encode_block(lang: str, texts: list[bytes]) -> pa.RecordBatch:
    """Dictionary-encode texts of one language as word `codes`, with a "." token at both ends of every segment."""
    normalized = (
        b".".join([b"", *texts, b""])
        .translate(_NORMALIZATION_TABLE)
        .replace(b".", b" . ")
        .strip()
    )
    encoded = (
        pc.ascii_split_whitespace(pa.array([normalized]).view(pa.string()))
        .flatten()
        .dictionary_encode()
    )
    codes = encoded.indices.to_numpy().astype(_ID, copy=False)
    # Skip the first dictionary entry, which is always the "." delimiter.
    words = encoded.dictionary[1:]
    counts = np.bincount(codes)[1:]
    lists = [
        pa.ListArray.from_arrays([0, len(words)], values) for values in (words, counts)
    ]
    columns = [
        pa.array([lang]),
        pa.array([counts.sum()]),
        *lists,
        pa.array([_compress_ints(codes)]),
    ]
    return pa.record_batch(columns, ["lang", "n", "words", "counts", "codes"])


@returning_memory
def _encode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in iter_chunk_slices(batch["text"], _BLOCK_BYTES):
            by_lang = defaultdict(list)
            for lang, text in zip(*batch[chunk].to_pydict().values()):
                if len(text) > _BLOCK_BYTES:
                    yield from (
                        _encode_block(lang, [passage])
                        for _, passage in iter_passages(text, _SEGMENT_END)
                    )
                else:
                    by_lang[lang].append(text)
            yield from map(_encode_block, by_lang, by_lang.values())


def _codes_to_word_ids(blocks: pa.Array, frequent: pa.Array) -> pa.Array:
    """Map each block's codes to global word IDs, collapsing each run of delimiters and rare words into one gap."""
    encoded = []
    for block, block_vocabulary in zip(blocks, frequent):
        codes = _decompress_ints(block.as_py(), _ID)
        code_to_id = np.full(codes.max() + 1, _GAP_ID, _ID)
        code_to_id[block_vocabulary.values.field("place").to_numpy() + 1] = (
            block_vocabulary.values.field("word_id").to_numpy()
        )
        ids = code_to_id[codes]
        encoded.append(
            ids[np.append(True, (ids[1:] != _GAP_ID) | (ids[:-1] != _GAP_ID))].tobytes()
        )
    return pa.array(encoded, pa.binary())


def _pack_pair_keys(prefixes: np.ndarray, word_ids: np.ndarray) -> np.ndarray:
    """Pack each (prefix, word ID) pair into one integer key, which is negative if the word is a gap."""
    return prefixes << 32 | word_ids


class _Trie:
    """Trie of phrases and their suffixes, stored by level. Each node is keyed by (parent node, last word)."""

    def __init__(self, phrases: pa.ListArray):
        self.lengths = pc.list_value_length(phrases).to_numpy()
        words = phrases.flatten().to_numpy()
        self.owners = np.repeat(np.arange(len(phrases)), self.lengths)
        # Each word of a phrase starts a suffix, which omits the `skipped` words before it.
        self.depths = np.repeat(np.cumsum(self.lengths), self.lengths) - np.arange(
            len(words)
        )
        self.skipped = self.lengths[self.owners] - self.depths
        self.nodes = np.zeros(len(words), np.int64)
        self.levels = []
        self.phrase_at = []
        for level in range(self.lengths.max()):
            suffixes = np.flatnonzero(self.depths > level)
            self.nodes[suffixes], node_keys = pd.factorize(
                _pack_pair_keys(self.nodes[suffixes], words[suffixes + level])
            )
            is_full_phrase = (self.skipped == 0) & (self.depths == level + 1)
            self.levels.append(pd.Index(node_keys))
            self.phrase_at.append(np.full(len(node_keys), -1))
            self.phrase_at[level][self.nodes[is_full_phrase]] = self.owners[
                is_full_phrase
            ]

    def matches(self, ids: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each level, yield the start positions of the matches in `ids` and the nodes they match."""
        starts = np.flatnonzero(ids != _GAP_ID)
        nodes = np.zeros(len(starts), np.int64)
        for level, node_keys in enumerate(self.levels):
            nodes = node_keys.get_indexer(_pack_pair_keys(nodes, ids[starts + level]))
            starts = starts[nodes >= 0]
            nodes = nodes[nodes >= 0]
            yield starts, nodes


def _pack_count_keys(phrases: np.ndarray, side: int, items: np.ndarray) -> np.ndarray:
    """Pack each (phrase, side, item) into one integer key, which is negative for a missing phrase or a gap."""
    return _pack_pair_keys(phrases * len(_SIDES) + side, items)


def _count_contexts(
    trie: _Trie, max_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple]:
    """Yield bounded batches of sorted context keys and their counts."""
    totals = [np.zeros(len(node_keys), np.int64) for node_keys in trie.levels]
    keys = []
    for batch in batches:
        for chunk in iter_chunk_slices(batch["ids"], _BLOCK_BYTES // 4):
            ids = np.frombuffer(b"".join(batch["ids"][chunk].to_pylist()), _ID)
            for level, (starts, nodes) in enumerate(trie.matches(ids)):
                np.add.at(totals[level], nodes, 1)
                if level + 1 < max_words:
                    phrases = trie.phrase_at[level][nodes]
                    for side, offset in (
                        [(AFTER, level + 1), (BEFORE, -1)] if level else [(AFTER, 1)]
                    ):
                        context_keys = _pack_count_keys(
                            phrases, side, ids[starts + offset]
                        )
                        keys.append(context_keys[context_keys >= 0])
            if sum(map(len, keys)) >= _KEY_BATCH_SIZE:
                yield count_values(np.concatenate(keys))
                keys = []
    if keys:
        yield count_values(np.concatenate(keys))
    for level, counts in enumerate(totals):
        suffixes = np.flatnonzero((trie.skipped > 0) & (trie.depths == level + 1))
        suffixes = suffixes[counts[trie.nodes[suffixes]] > 0]
        yield _pack_count_keys(
            trie.owners[suffixes], REST, trie.skipped[suffixes]
        ), counts[trie.nodes[suffixes]]


def _partition_counts(
    keys: np.ndarray, counts: np.ndarray, n_buckets: int
) -> pa.RecordBatch:
    """Hash-partition sorted keys into compressed buckets of delta-encoded keys followed by their counts."""
    buckets = (splitmix64(keys.view(np.uint64)) % np.uint64(n_buckets)).astype(
        np.min_scalar_type(n_buckets)
    )
    order = buckets.argsort(kind="stable")
    bucket_ids, sizes = count_values(buckets)
    parts = np.split(order, np.cumsum(sizes))[:-1]
    compressed = [
        _compress_ints(np.append(np.diff(keys[part], prepend=0), counts[part]))
        for part in parts
    ]
    return pa.record_batch(
        [bucket_ids.astype(np.int64), pa.array(compressed, pa.binary())],
        ["bucket", "counts"],
    )


def _merge_bucket_counts(bucket: pa.Table, min_count: int) -> pa.Table:
    parts = [
        _decompress_ints(compressed, _LONG).reshape(2, -1)
        for compressed in bucket["counts"].to_pylist()
    ]
    key_idx, keys = pd.factorize(
        np.concatenate([deltas.cumsum() for deltas, _ in parts])
    )
    totals = np.zeros(len(keys), np.int64)
    np.add.at(totals, key_idx, np.concatenate([counts for _, counts in parts]))
    keys = keys[totals >= min_count]
    totals = totals[totals >= min_count]
    positions, sides = np.divmod(keys >> 32, len(_SIDES))
    return pa.table(
        {
            "position": positions,
            "side": sides,
            "item": keys.astype(np.int32),
            "count": totals,
        }
    )


@dataclass(frozen=True)
class WordStream:
    """Encoded corpus: `blocks` of word `ids`, `totals` with the word count `n` per `lang`, and the `vocabulary`.

    The vocabulary has `lang`, `word`, `count` and `word_id` for words seen at least `min_count` times in a language.
    """

    blocks: DataFrame
    totals: Sized
    vocabulary: Sized
    min_count: int

    def surroundings(self, phrases: pa.ListArray, max_words: int) -> DataFrame:
        """Broadcast `phrases` of word IDs and count their contexts in one pass, keeping counts of at least `min_count`.

        Each row has the phrase's `position` in the list and a `count`. For `side` `BEFORE` or `AFTER`, it counts the
        phrase extended by word `item`, up to `max_words` in total. For `REST`, it counts the suffix after `item` words.
        """
        spark = self.blocks.sparkSession
        min_count = self.min_count
        broadcast_trie = spark.sparkContext.broadcast(_Trie(phrases))
        n_buckets = max(
            4 * shuffle_partitions(spark),
            2 * self.totals.metrics["n_words"] // _KEY_BATCH_SIZE,
        )

        @returning_memory
        def count_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return (
                _partition_counts(*key_counts, n_buckets)
                for key_counts in _count_contexts(
                    broadcast_trie.value, max_words, batches
                )
            )

        def merge_bucket(bucket: pa.Table) -> pa.Table:
            return _merge_bucket_counts(bucket, min_count)

        buckets = self.blocks.mapInArrow(
            count_partition, "bucket bigint, counts binary"
        ).groupBy("bucket")
        counts_df = materialize(
            buckets.applyInArrow(
                merge_bucket, "position bigint, side bigint, item int, count bigint"
            )
        )
        broadcast_trie.unpersist()
        return counts_df


def build_word_stream(texts: DataFrame, min_count: int) -> WordStream:
    """Encode non-null (`lang`, `text`) rows, splitting on spaces, tabs and `SEGMENT_DELIMITERS` and lowercasing A-Z."""
    schema = (
        "lang string, n bigint, words array<string>, counts array<bigint>, codes binary"
    )
    tokenized = texts.select("lang", col("text").cast("binary")).mapInArrow(
        _encode_blocks, schema
    )
    blocks = store_large_rows(
        tokenized.withColumn("block", monotonically_increasing_id()), "word-blocks"
    )
    words = blocks.select(
        "block",
        "lang",
        posexplode(arrays_zip("words", "counts")).alias("place", "entry"),
    )
    words = words.selectExpr(
        "block", "place", "lang", "entry.words AS word", "entry.counts AS count"
    )

    counts = (
        words.groupBy("lang", "word")
        .agg(F.sum("count").alias("count"))
        .where(col("count") >= min_count)
    )
    ranked = with_positions(measure(counts), [desc("count"), "lang", "word"]).frame
    vocabulary = measure(
        ranked.select(*counts.columns, col("position").cast("int").alias("word_id"))
    )

    frequent = skew_safe_join(
        words, vocabulary.select("lang", "word", "word_id"), ["lang", "word"]
    )
    block_vocabularies = frequent.groupBy("block").agg(
        collect_list(struct("place", "word_id")).alias("frequent")
    )
    joined_df = blocks.select("block", "codes").join(
        block_vocabularies.hint("merge"), "block"
    )
    encoded = joined_df.select(
        chunked_udf(_codes_to_word_ids, "binary")("codes", "frequent").alias("ids")
    )
    totals = measure(
        blocks.groupBy("lang").agg(F.sum("n").alias("n")), n_words="sum(n)"
    )
    return WordStream(
        store_large_rows(encoded, "word-ids"), totals, vocabulary, min_count
    )
