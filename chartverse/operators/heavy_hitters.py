"""A mergeable, fixed-memory sketch of the most frequent words (Misra and Gries 1982; Agarwal et al. 2012)."""

from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc

_ARROW_SCHEMA = pa.schema({"word": pa.string(), "n": pa.int64(), "credit": pa.int64()})


@dataclass(frozen=True)
class HeavyHitters:
    """A Misra-Gries sketch that tracks at most `capacity` words.

    `counters` holds each `word`, its count `n` since it was last inserted, and its residual count `credit`.
    On overflow, every credit is decremented by the largest evicted credit, and `shortfall` accumulates these
    decrements. It bounds the undercount of any word, tracked or not, and stays below 1 / `capacity` of all
    occurrences.
    """

    capacity: int
    counters: pa.Table
    shortfall: int = 0

    @classmethod
    def of(cls, words: pa.Array, capacity: int) -> "HeavyHitters":
        """Build a sketch from an array of word occurrences."""
        distinct, counts = words.value_counts().flatten()
        return cls(
            capacity, pa.table([distinct, counts, counts], schema=_ARROW_SCHEMA)
        )._trimmed()

    def merged(self, other: "HeavyHitters") -> "HeavyHitters":
        """Return a new sketch that merges this one with `other`."""
        grouped = pa.concat_tables([self.counters, other.counters]).group_by(
            "word", use_threads=False
        )
        counters = grouped.aggregate([("n", "sum"), ("credit", "sum")]).rename_columns(
            _ARROW_SCHEMA.names
        )
        return HeavyHitters(
            self.capacity, counters, self.shortfall + other.shortfall
        )._trimmed()

    def _trimmed(self) -> "HeavyHitters":
        if len(self.counters) <= self.capacity:
            return self
        ranked = self.counters.sort_by(
            [("credit", "descending"), ("word", "ascending")]
        )
        decrement = ranked["credit"][self.capacity]
        retained = ranked[: self.capacity]
        counters = retained.drop_columns("credit").append_column(
            "credit", pc.subtract(retained["credit"], decrement)
        )
        return HeavyHitters(self.capacity, counters, self.shortfall + decrement.as_py())
