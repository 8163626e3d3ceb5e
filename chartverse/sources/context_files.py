"""Executor-local disk cache of a model's context index.

Text generation accesses the index at random, and decoding a Parquet page per lookup would cost far more than the
sampling itself. Instead, each file is decoded once per executor into fixed-width records in Spark's local
directory, which is deleted when the executor exits. A context lookup then takes two small reads.
"""

import fcntl
import os
import random

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq

from chartverse.sources.paged import PagedTable

_ENTRY_DTYPE = np.dtype([("token_id", "i4"), ("mass", "f8")])
_CONTEXTS_PER_BLOCK = 32


def encode_context_keys(token_ids: np.ndarray) -> np.ndarray:
    """Encode contexts as fixed-width byte keys with the same sort order as `context_key`.

    Each context lies along the last axis, most recent token first and padded with -1.
    """
    return (
        (token_ids + 1).astype(">u4", "C").view(f"S{4 * token_ids.shape[-1]}")[..., 0]
    )


def _decode_context_keys(keys: pa.Array, context_length: int) -> np.ndarray:
    hex_keys = pc.ascii_rpad(pc.ascii_rtrim(keys, "."), 8 * context_length, "F")
    return np.frombuffer(bytes.fromhex("".join(hex_keys.to_pylist())), ">i4").reshape(
        -1, context_length
    )


def _expand_ranges(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return all integers in the given half-open ranges, and the range index of each."""
    range_indices = np.repeat(np.arange(len(starts)), ends - starts)
    return (
        np.arange(len(range_indices))
        + (ends - np.cumsum(ends - starts))[range_indices],
        range_indices,
    )


class ContextFiles:
    """Per-task reader for a `NextTokenModel.context_index`. Only the first key of each block is kept in memory."""

    def __init__(self, table: PagedTable, context_length: int):
        self.context_length = context_length
        self._context = np.dtype(
            [
                ("key", f"S{4 * context_length}"),
                ("start", "i4"),
                ("size", "i4"),
                ("escape", "f8"),
            ]
        )
        local_dir = os.environ["SPARK_LOCAL_DIRS"].split(",")[0]
        self._stems = [f"{local_dir}/{name}" for name in table.files]
        # Randomize the file order so that concurrent tasks share the decoding work.
        for file_index in random.Random().sample(
            range(len(table.files)), len(table.files)
        ):
            with open(f"{self._stems[file_index]}.ready", "ab", buffering=0) as marker:
                fcntl.flock(marker, fcntl.LOCK_EX)
                if not os.fstat(marker.fileno()).st_size:
                    with table.open_file(file_index) as source:
                        self._unpack(source, self._stems[file_index])
                    marker.write(b"\n")
        first_keys = [
            np.fromfile(f"{stem}.firsts", self._context["key"]) for stem in self._stems
        ]
        self._firsts = np.concatenate(first_keys)
        self._file_starts = np.cumsum([0, *map(len, first_keys)])

    def entries(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return all entries for `keys` in order, the key index of each entry, and the escape value of each key.

        `keys` must come from `encode_context_keys` and be sorted in ascending order.
        """
        start_blocks = np.maximum(self._firsts.searchsorted(keys) - 1, 0)
        blocks = np.unique(
            _expand_ranges(start_blocks, self._firsts.searchsorted(keys, "right"))[0]
        )
        file_indices = self._file_starts.searchsorted(blocks, "right") - 1
        starts = (blocks - self._file_starts[file_indices]) * _CONTEXTS_PER_BLOCK
        candidates = self._read(
            "contexts",
            self._context,
            file_indices,
            starts,
            np.full(len(blocks), _CONTEXTS_PER_BLOCK),
        )
        candidate_keys = candidates["key"].copy()
        positions, key_indices = _expand_ranges(
            candidate_keys.searchsorted(keys),
            candidate_keys.searchsorted(keys, "right"),
        )
        matches = candidates[positions]
        escapes = np.ones(len(keys))
        escapes[key_indices] = matches["escape"]
        entries = self._read(
            "entries",
            _ENTRY_DTYPE,
            file_indices[positions // _CONTEXTS_PER_BLOCK],
            matches["start"],
            matches["size"],
        )
        return entries, key_indices.repeat(matches["size"]), escapes

    def _read(
        self,
        suffix: str,
        dtype: np.dtype,
        file_indices: np.ndarray,
        starts: np.ndarray,
        sizes: np.ndarray,
    ):
        chunks = []
        byte_ranges = np.array([sizes, starts], np.int64) * dtype.itemsize
        unique_files, boundaries = np.unique(file_indices, return_index=True)
        for file_index, file_ranges in zip(
            unique_files, np.split(byte_ranges, boundaries[1:], axis=1)
        ):
            with open(f"{self._stems[file_index]}.{suffix}", "rb", buffering=0) as file:
                chunks += map(
                    os.pread,
                    [file.fileno()] * file_ranges.shape[1],
                    *file_ranges.tolist(),
                )
        return np.frombuffer(b"".join(chunks), dtype)

    def _unpack(self, source: pa.NativeFile, stem: str) -> None:
        """Decode a Parquet file into local binary files.

        A context may span several consecutive records, each with a possibly empty subset of its entries.
        """
        first_keys, n_entries = [], 0
        with open(f"{stem}.contexts", "wb") as contexts_file, open(
            f"{stem}.entries", "wb"
        ) as entries_file:
            for batch in pq.ParquetFile(source).iter_batches(use_threads=False):
                runs = pc.run_end_encode(batch["key"])
                offsets, padding = np.append(0, runs.run_ends), (
                    0,
                    -len(runs.values) % _CONTEXTS_PER_BLOCK,
                )
                run_indices = np.pad(np.arange(len(runs.values)), padding, "edge")
                keys, starts = (
                    encode_context_keys(
                        _decode_context_keys(runs.values, self.context_length)
                    )[run_indices],
                    offsets[run_indices],
                )
                fields = [
                    keys,
                    n_entries + starts,
                    np.pad(np.diff(offsets), padding),
                    batch["escape"].to_numpy()[starts],
                ]
                contexts_file.write(np.rec.fromarrays(fields, self._context).tobytes())
                entries_file.write(
                    np.rec.fromarrays(
                        [batch[name].to_numpy() for name in _ENTRY_DTYPE.names],
                        _ENTRY_DTYPE,
                    ).tobytes()
                )
                first_keys.append(keys[::_CONTEXTS_PER_BLOCK].copy())
                n_entries += len(batch)
        np.concatenate(first_keys).tofile(f"{stem}.firsts")
