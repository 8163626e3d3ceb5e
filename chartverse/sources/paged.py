"""Sorted Parquet tables in shared storage that let tasks do point lookups without a join.

Spark sorts the rows by key and writes them in small row groups, called *pages* here. A task prunes files using a
per-file min/max key index, and pages using footer statistics. It reads only the matching pages and keeps them in
an LRU cache.
"""

from bisect import bisect_left, bisect_right
from collections import OrderedDict
from collections.abc import Callable, Hashable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import lru_cache
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartverse.session import min_rows_per_partition, parallelism
from chartverse.sources import filesystem

PAGE_ROWS = 4096
CACHED_PAGES = 1024

_PAGES_PER_FILE = 1024
_MAX_OPEN_FILES = 64
_MAX_CONCURRENT_READS = 16


def write_paged(
    df: DataFrame, n_rows: int, path: str, sort_columns: Sequence[str] = ()
) -> None:
    """Write `df` to the new directory `path`, sorted by `key` and `sort_columns`.

    `df` must consist of an ASCII `key` column and numeric columns, and `n_rows` is its approximate row count.
    A key's rows may span any number of pages and files, so no single task has to hold them all.
    """
    spark = df.sparkSession
    n_files = 1 + max(
        n_rows // (PAGE_ROWS * _PAGES_PER_FILE),
        min(n_rows // min_rows_per_partition(spark), parallelism(spark)),
    )
    sorted_df = df.repartitionByRange(
        n_files, "key", *sort_columns
    ).sortWithinPartitions("key", *sort_columns)
    sorted_df.write.option("parquet.block.row.count.limit", PAGE_ROWS).parquet(path)


def _arrow_location(path: str) -> tuple[fs.FileSystem, str] | None:
    """Resolve a Hadoop path to an Arrow file system and path, or return None if Arrow cannot access it."""
    scheme, _, remainder = path.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), remainder
    try:
        arrow_fs, table_dir = fs.FileSystem.from_uri(
            f"s3:{remainder}" if scheme == "s3a" else path
        )
        return (
            (arrow_fs, table_dir)
            if arrow_fs.get_file_info(table_dir).type == fs.FileType.Directory
            else None
        )
    except (OSError, pa.ArrowException):
        return None


@dataclass(frozen=True)
class _KeyRanges:
    """The min and max keys of consecutive files or pages in a sorted table."""

    firsts: list[str]
    lasts: list[str]

    def holding(self, key: str) -> range:
        return range(bisect_left(self.lasts, key), bisect_right(self.firsts, key))


@dataclass(frozen=True)
class PagedTable:
    """Metadata for reading a table written by `write_paged`: its file system, directory, files and key ranges."""

    system: fs.FileSystem | None
    folder: str
    files: list[str]
    ranges: _KeyRanges

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "PagedTable":
        """Open the table at `path`, whose basename must be unique across tables.

        If only Hadoop can read the file system, Spark copies the files to each executor's local disk.
        """
        location = _arrow_location(filesystem.qualify_path(spark, path))
        if location is None:
            spark.sparkContext.addFile(path, recursive=True)
            location = None, path.rpartition("/")[2]
        key_ranges_df = (
            spark.read.parquet(path)
            .groupBy("_metadata.file_name")
            .agg(F.min("key"), F.max("key"))
        )
        file_names, min_keys, max_keys = (
            key_ranges_df.toArrow().sort_by("file_name").to_pydict().values()
        )
        return cls(*location, file_names, _KeyRanges(min_keys, max_keys))

    def open_file(self, file_index: int) -> pa.NativeFile:
        """Open `files[file_index]` from within a task."""
        table_dir = self.folder if self.system else SparkFiles.get(self.folder)
        return (self.system or fs.LocalFileSystem()).open_input_file(
            f"{table_dir}/{self.files[file_index]}"
        )


class LruCache:
    """A least-recently-used cache that limits the total `size` of its values to `capacity`."""

    def __init__(self, capacity: int, size: Callable[[Any], int] = lambda _: 1):
        self._values = OrderedDict()
        self._room = capacity
        self._size = size

    def get(self, keys: Iterable[Hashable], loader: Callable[[list], Iterable]) -> dict:
        """Return the value for each key, loading all cache misses with a single call to `loader`."""
        keys = set(keys)
        missing_keys = sorted(key for key in keys if key not in self._values)
        for key, value in zip(
            missing_keys, loader(missing_keys) if missing_keys else ()
        ):
            self._values[key] = value
            self._room -= self._size(value)
        result = {key: self._values[key] for key in keys}
        for key in keys:
            self._values.move_to_end(key)
        while self._room < 0:
            self._room += self._size(self._values.popitem(last=False)[1])
        return result


class PageReader:
    """Per-task reader for a `PagedTable`. Holds at most `cached_pages` pages, plus those of the current request."""

    def __init__(self, table: PagedTable, cached_pages: int = CACHED_PAGES):
        self.pages_read = 0
        self._table = table
        self._pages = LruCache(cached_pages)
        self._file = lru_cache(_MAX_OPEN_FILES)(self._open)
        self._threads = ThreadPoolExecutor(_MAX_CONCURRENT_READS)

    def __enter__(self) -> "PageReader":
        return self

    def __exit__(self, *_) -> None:
        self._threads.shutdown()
        self._file.cache_clear()

    def rows(self, keys: Iterable[str]) -> dict[str, np.ndarray]:
        """Return each key's rows in order, as a structured array of the non-key columns. Missing keys are omitted."""
        page_ids_by_key = {key: self._places(key) for key in sorted(set(keys))}
        pages = self._pages.get(
            (page_id for page_ids in page_ids_by_key.values() for page_id in page_ids),
            self._read_all,
        )
        rows_by_key = {}
        for key, page_ids in page_ids_by_key.items():
            chunks = []
            for page_keys, offsets, records in map(pages.get, page_ids):
                index = page_keys.searchsorted(key.encode())
                chunks += [records[offsets[index] : offsets[index + 1]]] * bool(
                    page_keys[index] == key.encode()
                )
            if chunks:
                rows_by_key[key] = np.concatenate(chunks) if chunks[1:] else chunks[0]
        return rows_by_key

    def _places(self, key: str) -> list[tuple[int, int]]:
        return [
            (file, page)
            for file in self._table.ranges.holding(key)
            for page in self._file(file)[2].holding(key)
        ]

    def _open(
        self, file_index: int
    ) -> tuple[pa.NativeFile, pq.FileMetaData, _KeyRanges]:
        handle = self._table.open_file(file_index)
        footer = pq.read_metadata(handle)
        column_index = footer.schema.names.index("key")
        key_stats = [
            footer.row_group(page).column(column_index).statistics
            for page in range(footer.num_row_groups)
        ]
        return (
            handle,
            footer,
            _KeyRanges(
                [stats.min for stats in key_stats], [stats.max for stats in key_stats]
            ),
        )

    def _read_all(self, page_ids: list[tuple[int, int]]) -> Iterable[tuple]:
        """Read the given pages. Remote reads are I/O-bound, so they run concurrently."""
        self.pages_read += len(page_ids)
        is_remote = self._table.system and not isinstance(
            self._table.system, fs.LocalFileSystem
        )
        return (self._threads.map if is_remote else map)(self._read, page_ids)

    def _read(
        self, place: tuple[int, int]
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Read the page at a (file, row group) index pair. Return its distinct keys, their row offsets and its rows."""
        handle, footer, _ = self._file(place[0])
        page = pq.ParquetFile(handle, metadata=footer, pre_buffer=True).read_row_group(
            place[1], use_threads=False
        )
        runs = pc.run_end_encode(page["key"].combine_chunks())
        values = page.drop_columns("key")
        records = np.rec.fromarrays(
            [column.to_numpy() for column in values.columns], names=values.column_names
        )
        return (
            runs.values.to_numpy(zero_copy_only=False).astype("S"),
            np.append(0, runs.run_ends),
            np.asarray(records),
        )
