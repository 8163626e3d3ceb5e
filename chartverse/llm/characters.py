"""Executor-side helpers for processing text as NumPy code point arrays in bounded chunks."""

import functools
import itertools
import re
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

CHUNK_BYTES = 2**18

# Fixed overhead added to each row's size, which also caps the number of rows per chunk.
_ROW_BYTES = 64


def iter_chunk_slices(
    values: pa.Array, max_bytes: int = CHUNK_BYTES
) -> Iterator[slice]:
    """Yield row slices of about `max_bytes` for an array of texts or id lists. Values are never split."""
    length_func = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    sizes = length_func(values).fill_null(0).to_numpy().astype(np.int64) + _ROW_BYTES
    boundaries = np.flatnonzero(
        np.diff((np.cumsum(sizes) - sizes) // max_bytes, prepend=-1, append=-1)
    )
    return itertools.starmap(slice, itertools.pairwise(boundaries.tolist()))


def iter_passages(text: str, ending: re.Pattern) -> Iterator[tuple[int, str]]:
    """Yield (offset, passage) pairs, ending each passage at the first `ending` match after `CHUNK_BYTES` characters."""
    start = 0
    while match := ending.search(text, start + CHUNK_BYTES):
        yield start, text[start : match.end()]
        start = match.end()
    yield start, text[start:]


def returning_memory(
    task: Callable[[Iterator], Iterator],
) -> Callable[[Iterator], Iterator]:
    """Wrap `task`, a function over a partition's batches, to release unused memory to the OS when it finishes.

    Spark reuses Python workers across stages, and idle workers would otherwise retain much of their peak memory.
    The task uses the system allocator, which releases more memory than Arrow's default pool.
    """

    @functools.wraps(task)
    def wrapper(batches: Iterator) -> Iterator:
        default_pool = pa.default_memory_pool()
        system_pool = pa.system_memory_pool()
        pa.set_memory_pool(system_pool)
        try:
            yield from task(batches)
        finally:
            pa.set_memory_pool(default_pool)
            default_pool.release_unused()
            system_pool.release_unused()

    return wrapper


def chunked_udf(
    func: Callable[..., pa.Array], return_type: str, max_bytes: int = CHUNK_BYTES
) -> Callable[..., Column]:
    """Build an Arrow UDF that calls `func` on chunks sized by the first column, regardless of Spark's batch size."""

    @returning_memory
    def apply_in_chunks(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for batch in batches:
            columns = batch if isinstance(batch, tuple) else (batch,)
            for chunk in iter_chunk_slices(columns[0], max_bytes):
                yield func(*(column[chunk] for column in columns))

    # Marked nondeterministic only to stop Spark from inlining the call into every filter and projection that uses it.
    return arrow_udf(apply_in_chunks, return_type).asNondeterministic()


def to_strings(texts: pa.Array) -> list[str]:
    """Convert an Arrow array to Python strings, replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return [
        (raw or b"").decode(errors="replace")
        for raw in texts.cast(pa.large_binary()).to_pylist()
    ]


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash each uint64 value to a well-mixed 64-bit result using the SplitMix64 output function."""
    mixed = values + np.uint64(0x9E3779B97F4A7C15)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(factor)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def count_values(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values in ascending order and their counts. Sorts `values` in place."""
    values.sort()
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    boundaries = np.flatnonzero(is_boundary)
    return values[boundaries[:-1]], np.diff(boundaries)


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.append(0, np.cumsum(lengths, dtype=np.int64))


class CodePointBuffer:
    """Newline-terminated texts concatenated into one code point array, `points`. Text i starts at `bounds[i]`."""

    def __init__(self, texts: Sequence[str]):
        self.points = np.frombuffer("\n".join([*texts, ""]).encode("utf-32-le"), "<u4")
        self.bounds = lengths_to_offsets([len(text) + 1 for text in texts])
        self.n_texts = len(texts)
        self._alphabet = np.arange(self.points.max(initial=0) + 1, dtype="<u4")

    def are(self, predicate: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
        """Return a boolean mask of the characters that satisfy `predicate`, such as `np.strings.isalpha`."""
        return predicate(self._alphabet.view("<U1")).take(self.points)

    def are_in(self, characters: str) -> np.ndarray:
        """Return a boolean mask of the code points that occur in `characters`."""
        return np.isin(self._alphabet, [*map(ord, characters)]).take(self.points)

    def lowered(self, ascii_only: bool = False) -> np.ndarray:
        """Return lowercased code points, mapped one-to-one to preserve offsets."""
        lookup = self._alphabet.copy()
        uppercase = np.flatnonzero(
            np.strings.isupper(lookup[: 128 if ascii_only else None].view("<U1"))
        )
        lookup[uppercase] = [
            ord(chr(code_point).lower()[0]) for code_point in uppercase.tolist()
        ]
        return lookup.take(self.points)

    def text_of(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each position. `positions` must be sorted in ascending order."""
        return np.repeat(
            np.arange(self.n_texts), np.diff(np.searchsorted(positions, self.bounds))
        )


class WordSpans:
    """Maximal runs of `code_points` where `word_mask` is true. The mask must be false for newlines."""

    def __init__(self, code_points: np.ndarray, word_mask: np.ndarray):
        boundaries = np.flatnonzero(np.diff(word_mask, prepend=False))
        self.starts = boundaries[::2]
        self.lengths = boundaries[1::2] - self.starts
        self._first = lengths_to_offsets(self.lengths)[:-1]

        # A word's hash is the sum of the hashes of its (offset, character) pairs.
        word_chars = code_points[word_mask]
        char_offsets = np.arange(len(word_chars)) - np.repeat(self._first, self.lengths)
        self._sums = np.zeros(len(word_chars) + 1, np.uint64)
        np.cumsum(
            splitmix64((char_offsets << 21 | word_chars).view(np.uint64)),
            out=self._sums[1:],
        )

    def hashes(self, max_length: int | None = None) -> np.ndarray:
        """Return a 64-bit hash of each word, optionally limited to its first `max_length` characters."""
        lengths = (
            self.lengths if max_length is None else np.minimum(self.lengths, max_length)
        )
        return self._sums.take(self._first + lengths) - self._sums.take(self._first)
