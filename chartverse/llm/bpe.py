"""Byte-level BPE encoding and decoding. The encoder uses a pair occurrence index.

Each task processes its partition a few megabytes at a time and stores the distinct pre-tokens (see `pieces`)
in a single linked list of tokens. An index maps each mergeable pair to its positions. Merges are applied in
ascending rank order, each at all of its positions at once, and only the adjacent pairs are reindexed.
Token ids match those produced by the `tokenizers` library for the same tokenizer file.
"""

import heapq
import itertools
import json
import re
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from chartverse.llm.characters import (
    chunked_udf,
    iter_chunk_slices,
    lengths_to_offsets,
    iter_passages,
    to_strings,
)
from chartverse.llm.documents import with_struct_fields
from chartverse.llm.pieces import pretokenize

_PAIR_INDEX_BYTES = 2 * 2**20
_PAIR_BATCH_SIZE = 2**18
_BETWEEN_PIECES, _MERGED_AWAY = -1, -2


@dataclass(frozen=True)
class Vocabulary:
    """A byte-level BPE model. Row r of `merges` holds the left, right and merged token ids for rank r."""

    token_bytes: pa.Array
    byte_ids: np.ndarray
    merges: np.ndarray
    special_ids: dict[str, int]

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode texts as token ids. Only a chunk's last text can be oversized; if so, it is split into passages."""
        if (
            not len(texts)
            or (pc.binary_length(texts[-1]).as_py() or 0) <= _PAIR_INDEX_BYTES
        ):
            return self._encode_whole(texts)
        passages = pa.array(
            (
                passage
                for _, passage in iter_passages(
                    *to_strings(texts[-1:]), self._piece_end()
                )
            ),
            texts.type,
        )
        parts = pa.concat_arrays([texts[:-1], passages])
        ids = pa.concat_arrays(
            [
                self._encode_whole(parts[chunk])
                for chunk in iter_chunk_slices(parts, _PAIR_INDEX_BYTES)
            ]
        )
        return pa.ListArray.from_arrays(
            ids.offsets.take([*range(len(texts)), len(parts)]), ids.values
        )

    def _piece_end(self) -> re.Pattern:
        """Build a pattern for safe split points: word ends before whitespace that no special token can span."""
        excluded_chars = {
            char
            for token in self.special_ids
            for char in re.findall(r"\S(?=[ \n])", token)
        }
        return re.compile(rf"[^\s{re.escape(''.join(excluded_chars))}](?=[ \n])")

    def _encode_whole(self, texts: pa.Array) -> pa.ListArray:
        pieces_by_text = pa.concat_arrays(
            [
                pretokenize(to_strings(texts[chunk]), self.special_ids)
                for chunk in iter_chunk_slices(texts)
            ]
        )
        pieces = pieces_by_text.values.dictionary_encode()
        tokens = _PairIndex(self, pieces.dictionary).merge_all().take(pieces.indices)
        return pa.ListArray.from_arrays(
            tokens.offsets.take(pieces_by_text.offsets), tokens.values
        )

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to text."""
        ids = id_lists.flatten()
        in_vocab = pc.and_(
            pc.greater_equal(ids, 0), pc.less(ids, len(self.token_bytes))
        )
        parts = self.token_bytes.take(pc.if_else(in_vocab, ids, None)).fill_null(b"")
        offsets = lengths_to_offsets(
            pc.list_value_length(id_lists).fill_null(0).to_numpy()
        ).astype(np.int32)
        joined = pc.binary_join(pa.ListArray.from_arrays(offsets, parts), b"")
        return pa.array(
            [raw.decode(errors="replace") for raw in joined.to_pylist()], pa.string()
        )


def load_vocabulary(path: str) -> Vocabulary:
    """Load a local `tokenizer.json`. Raise ValueError unless it defines a plain byte-level BPE model."""
    spec = json.loads(Path(path).read_text(encoding="utf-8"))
    _validate_tokenizer_spec(spec)
    ids = spec["model"]["vocab"]
    special_ids = {token["content"]: token["id"] for token in spec["added_tokens"]}
    pairs = (
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in spec["model"]["merges"]
    )
    merges = np.array(
        [(ids[left], ids[right], ids[left + right]) for left, right in pairs], np.int32
    ).reshape(-1, 3)

    # The file maps printable Latin-1 bytes to themselves and all other bytes to code points starting at U+0100.
    printable_bytes = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    extra_code_points = itertools.count(0x100)
    byte_to_unicode = [
        byte if byte in printable_bytes else next(extra_code_points)
        for byte in range(256)
    ]
    to_latin1 = dict(zip(byte_to_unicode, range(256)))
    token_bytes = [b""] * (max([*ids.values(), *special_ids.values()]) + 1)
    for token, token_id in (ids | special_ids).items():
        token_bytes[token_id] = (
            token.encode()
            if token in special_ids
            else token.translate(to_latin1).encode("latin-1")
        )

    ranks = np.arange(len(merges))
    max_rank_by_token = np.full(len(token_bytes), -1)
    np.maximum.at(max_rank_by_token, merges[:, 2], ranks)
    if (max_rank_by_token[merges[:, :2]] >= ranks[:, None]).any():
        raise ValueError(
            f"{path} uses a token in a merge that ranks before one that makes it."
        )
    byte_ids = np.array(
        [ids[chr(code_point)] for code_point in byte_to_unicode], np.int32
    )
    return Vocabulary(pa.array(token_bytes, pa.binary()), byte_ids, merges, special_ids)


def encode_documents(docs_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add a `token_ids` column that encodes each text. Null or empty text produces an empty array.

    No tokens are added, and there is no truncation or padding. Special tokens in the text map to their own ids.
    Rows, including duplicates, are encoded independently. Empty input produces an empty result, and an existing
    `token_ids` column is overwritten. Long texts are split into passages at whitespace and need about ten times
    their size in memory.
    """
    return docs_df.withColumn(
        "token_ids",
        chunked_udf(vocabulary.encode, "array<int>", _PAIR_INDEX_BYTES)("text"),
    )


def decode_documents(encoded_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode `token_ids` into a `decoded` text column, keeping special tokens.

    Null and unknown ids are skipped, a null array decodes to an empty string, and invalid UTF-8 becomes U+FFFD.
    """
    return encoded_df.withColumn(
        "decoded", chunked_udf(vocabulary.decode, "string")("token_ids")
    )


def round_trip(
    docs_df: DataFrame, vocabulary: Vocabulary, packed: bool = False
) -> DataFrame:
    """Combine `encode_documents` and `decode_documents` in one UDF, using one Python worker per task instead of two.

    If `packed`, `token_ids` is a binary column of little-endian uint32 values, the format training code reads.
    """

    def encode_and_decode(texts: pa.Array) -> pa.StructArray:
        id_lists = vocabulary.encode(texts)
        decoded = pa.concat_arrays(
            [
                vocabulary.decode(id_lists[chunk])
                for chunk in iter_chunk_slices(id_lists)
            ]
        )
        if packed:
            id_lists = pa.array(
                (ids.values.to_numpy().astype("<u4").tobytes() for ids in id_lists),
                pa.binary(),
            )
        return pa.StructArray.from_arrays([id_lists, decoded], ["token_ids", "decoded"])

    return_type = f"token_ids {'binary' if packed else 'array<int>'}, decoded string"
    return with_struct_fields(
        docs_df,
        chunked_udf(encode_and_decode, return_type, _PAIR_INDEX_BYTES)("text"),
        ["token_ids", "decoded"],
    )


def _validate_tokenizer_spec(spec: dict) -> None:
    model = spec["model"]
    pre_tokenizer = spec.get("pre_tokenizer") or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    if (
        (
            model.get("type", "BPE"),
            pre_tokenizer.get("type"),
            pre_tokenizer.get("use_regex", True),
        )
        != ("BPE", "ByteLevel", True)
        or spec.get("normalizer")
        or pre_tokenizer.get("add_prefix_space")
        or any(model.get(option) for option in unsupported_options)
        or any(
            token.get(option)
            for token in spec["added_tokens"]
            for option in ("single_word", "lstrip", "rstrip")
        )
    ):
        raise ValueError(
            "Only plain byte-level BPE is supported: no normaliser, prefix, suffix or dropout."
        )


def _pack_pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (left.astype(np.int64) << 32) + right


class _PairIndex:
    """A doubly linked list of all pieces' tokens, with an index from merge rank to pair start positions.

    Entries invalidated by an adjacent merge stay in the index and are filtered out lazily on use.
    """

    def __init__(self, vocabulary: Vocabulary, pieces: pa.BinaryArray):
        self.merges = vocabulary.merges
        keys = _pack_pair_keys(self.merges[:, 0], self.merges[:, 1])
        self.ranks_by_key = keys.argsort().astype(np.min_scalar_type(len(keys)))
        self.sorted_keys = np.append(keys[self.ranks_by_key], np.iinfo(np.int64).max)

        offsets = lengths_to_offsets(pc.binary_length(pieces).to_numpy())
        tokens = vocabulary.byte_ids[
            np.frombuffer(pieces.buffers()[2], np.uint8, offsets[-1])
        ]
        for token, token_id in vocabulary.special_ids.items():
            if (piece_index := pieces.index(token.encode()).as_py()) >= 0:
                tokens[offsets[piece_index] : offsets[piece_index + 1]] = _MERGED_AWAY
                tokens[offsets[piece_index]] = token_id
        self.tokens = np.insert(tokens, offsets, _BETWEEN_PIECES)
        all_positions = np.arange(len(self.tokens), dtype=np.int32)
        self.following = all_positions + 1
        self.preceding = all_positions - 1
        self.positions: dict[int, list[np.ndarray]] = {}
        self.active_ranks: list[int] = []
        for start in range(0, len(all_positions) - 1, _PAIR_BATCH_SIZE):
            self._index(all_positions[:-1][start : start + _PAIR_BATCH_SIZE])

    def merge_all(self) -> pa.ListArray:
        """Apply all matching merges in ascending rank order and return the tokens of each piece."""
        while self.active_ranks:
            self._merge(heapq.heappop(self.active_ranks))
        remaining = self.tokens[self.tokens != _MERGED_AWAY]
        boundaries = np.flatnonzero(remaining == _BETWEEN_PIECES)
        return pa.ListArray.from_arrays(
            (boundaries - np.arange(len(boundaries))).astype(np.int32),
            remaining[remaining >= 0],
        )

    def _index(self, starts: np.ndarray) -> None:
        """Index the mergeable pairs at `starts` by merge rank."""
        keys = _pack_pair_keys(
            self.tokens.take(starts), self.tokens.take(self.following.take(starts))
        )
        key_indices = self.sorted_keys.searchsorted(keys)
        is_mergeable = self.sorted_keys.take(key_indices) == keys
        starts = starts[is_mergeable]
        ranks = self.ranks_by_key.take(key_indices[is_mergeable])
        if not len(ranks):
            return
        order = ranks.argsort(kind="stable")
        starts = starts.take(order)
        ranks = ranks.take(order)
        rank_offsets = [0, *((ranks[1:] != ranks[:-1]).nonzero()[0] + 1).tolist()]
        for rank, begin, end in zip(
            ranks[rank_offsets].tolist(), rank_offsets, [*rank_offsets[1:], None]
        ):
            if rank not in self.positions:
                self.positions[rank] = []
                heapq.heappush(self.active_ranks, rank)
            self.positions[rank].append(starts[begin:end])

    def _merge(self, rank: int) -> None:
        left, right, merged = self.merges[rank].tolist()
        starts = np.sort(np.concatenate(self.positions.pop(rank)))
        is_valid = (self.tokens.take(starts) == left) & (
            self.tokens.take(self.following.take(starts)) == right
        )
        is_valid[1:] &= starts[1:] != starts[:-1]
        starts = starts[is_valid]
        if not len(starts):
            return
        if left == right:
            # Pairs overlap in a run of identical tokens, so merge every other pair, starting from the left.
            indices = np.arange(len(starts))
            overlaps = np.append(False, self.following[starts[:-1]] == starts[1:])
            starts = starts[
                (indices - np.maximum.accumulate(np.where(overlaps, 0, indices))) % 2
                == 0
            ]
        right_positions = self.following.take(starts)
        next_positions = self.following.take(right_positions)
        self.tokens[starts], self.tokens[right_positions] = merged, _MERGED_AWAY
        self.following[starts], self.preceding[next_positions] = next_positions, starts
        self._index(np.concatenate([self.preceding.take(starts), starts]))
