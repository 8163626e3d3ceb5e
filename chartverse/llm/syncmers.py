"""Document fingerprinting with closed syncmers (Edgar, 2021).

A k-mer is a sequence of k consecutive tokens. It is a closed syncmer, used here as an anchor, if its
minimum-hash s-mer is its first or its last. Selection depends only on the k-mer, so a passage has the same
anchors regardless of context. About 2 in k - s + 1 k-mers are selected, including at least one of any k - s
consecutive k-mers, so two texts that share 2k - s - 1 consecutive tokens always share an anchor.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_join,
    array_min,
    coalesce,
    col,
    concat,
    least,
    lit,
    lpad,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from chartverse.llm.expressions import index_range, let

# Tokenize by word. Thai, Lao, kana and Han are written without spaces, so each character is a token. Very long
# runs, such as encoded data, are split into 24-character chunks.
WORD_PATTERN = r"[^\s\x{0E00}-\x{0EFF}\x{3040}-\x{9FFF}]{1,24}|\S"
CHARACTER_PATTERN = r"(?s)."


@dataclass(frozen=True)
class SyncmerScheme:
    """Anchor selection parameters: the k-mer length `k`, the s-mer length `s` and the token regex `symbol`."""

    k: int = 8
    s: int = 2
    symbol: str = WORD_PATTERN

    def __post_init__(self):
        if not 0 < self.s < self.k:
            raise ValueError("An s-mer must be shorter than a k-mer, and not empty.")

    def anchors(self, text: Column) -> Column:
        """Return a text's closed syncmers in order, as structs of 0-based token `position` and `hash`.

        A text too short to contain a syncmer gets a single anchor at position 0. A null text, or one without
        tokens, has no anchors.
        """
        return let(
            regexp_extract_all(coalesce(text, lit("")), lit(self.symbol), 0),
            self._anchors,
        )

    def fingerprint(self, text: Column) -> Column:
        """Return a text's distinct anchor hashes in ascending order. Identical texts have identical fingerprints."""
        return _distinct_hashes(self.anchors(text))

    def _anchors(self, tokens: Column) -> Column:
        def hash_smer(start: Column) -> Column:
            return xxhash64(*(tokens[start + offset] for offset in range(self.s)))

        def find_syncmer_starts(smer_hashes: Column) -> Column:
            last_offset = self.k - self.s
            return F.filter(
                index_range(size(smer_hashes) - last_offset),
                lambda i: least(smer_hashes[i], smer_hashes[i + last_offset])
                == array_min(F.slice(smer_hashes, i + 1, last_offset + 1)),
            )

        def build_anchor(start: Column) -> Column:
            return struct(
                start.alias("position"),
                xxhash64(F.slice(tokens, start + 1, self.k)).alias("hash"),
            )

        def default_to_text_start(starts: Column) -> Column:
            return when(
                (size(starts) == 0) & (size(tokens) > 0), array(lit(0))
            ).otherwise(starts)

        syncmer_starts = let(
            transform(index_range(size(tokens) - self.s + 1), hash_smer),
            find_syncmer_starts,
        )
        return transform(let(syncmer_starts, default_to_text_start), build_anchor)


def _distinct_hashes(anchors: Column) -> Column:
    return sort_array(array_distinct(anchors["hash"]))


def fingerprint_documents(
    docs: DataFrame, scheme: SyncmerScheme = SyncmerScheme()
) -> DataFrame:
    """Add `anchors` and `fingerprint` columns to `docs`, replacing any existing columns with those names.

    Both are empty for null or blank text. Rows are processed independently, including duplicates, and empty input
    gives empty output. Each text is processed whole, so memory use grows with its token count.
    """
    anchored_df = docs.withColumn("anchors", scheme.anchors(col("text")))
    return anchored_df.withColumn("fingerprint", _distinct_hashes(col("anchors")))


def jaccard_similarity(left: Column, right: Column) -> Column:
    """Return the Jaccard similarity of two fingerprints, from 0 to 1. Two empty fingerprints have similarity 1."""
    return let(
        size(array_intersect(left, right)),
        lambda n_shared: coalesce(
            try_divide(n_shared, size(left) + size(right) - n_shared), lit(1.0)
        ),
    )


def fingerprint_to_hex(fingerprint: Column) -> Column:
    """Encode a fingerprint as a string with 16 hexadecimal digits per hash."""
    return array_join(
        transform(fingerprint, lambda value: lpad(F.hex(value), 16, "0")), ""
    )


def matching_positions(left: Column, right: Column) -> Column:
    """Match two anchor arrays by hash, returning each match's `position` in `left` and `other_position` in `right`.

    Matches are sorted by `position`, and those from the same copied passage have the same position difference.
    A repeated anchor matches only once, pairing its last occurrence in `left` with its first occurrence in
    `right`. Uses a sort-merge, so the cost is O(n log n) in the number of anchors.
    """

    def tag_with_side(anchors: Column, side: int) -> Column:
        return transform(
            anchors,
            lambda a: struct(
                a.hash.alias("hash"),
                lit(side).alias("side"),
                a.position.alias("position"),
            ),
        )

    def find_adjacent_matches(merged: Column) -> Column:
        match_indices = F.filter(
            index_range(size(merged) - 1),
            lambda i: (merged[i].hash == merged[i + 1].hash)
            & (merged[i].side < merged[i + 1].side),
        )
        return transform(
            match_indices,
            lambda i: struct(
                merged[i].position.alias("position"),
                merged[i + 1].position.alias("other_position"),
            ),
        )

    return sort_array(
        let(
            sort_array(concat(tag_with_side(left, 0), tag_with_side(right, 1))),
            find_adjacent_matches,
        )
    )
