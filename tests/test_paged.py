"""Tests that paged table lookups return all rows for a key, read few pages and respect the cache limit."""

from dataclasses import replace

import pytest
from pyarrow import fs
from pyspark.sql.functions import lit, udf

from chartverse.session import MIN_SLICE_ROWS
from chartverse.sources import paged
from chartverse.sources.paged import PagedTable, PageReader, LruCache, write_paged
from chartverse.sources.tables import small_table
from tests.support import settings

# One hot key accounts for a third of the rows, so it spans several files.
VALUES = {
    f"k{n:03d}": list(range(600 if n == 100 else n % 7 + 1)) for n in range(0, 600, 2)
}


@pytest.fixture(scope="module")
def path(spark, tmp_path_factory) -> str:
    rows = [
        (key, value) for key, values in VALUES.items() for value in reversed(values)
    ]
    table_dir = f"{tmp_path_factory.mktemp('paged')}/a table"
    with pytest.MonkeyPatch.context() as patch, settings(
        spark, {MIN_SLICE_ROWS: "200"}
    ):
        patch.setattr(paged, "PAGE_ROWS", 16)
        patch.setattr(paged, "_PAGES_PER_FILE", 16)
        write_paged(
            small_table(spark, rows, "key string, value int"),
            len(rows),
            table_dir,
            ["value"],
        )
    return table_dir


@pytest.mark.parametrize("is_remote", [False, True])
def test_lookup_returns_all_rows_in_order_regardless_of_cache_state(
    spark, path, is_remote
):
    table = PagedTable.open(spark, path)
    if is_remote:
        table = replace(
            table,
            system=fs.SubTreeFileSystem("/", table.system),
            folder=table.folder.lstrip("/"),
        )
    assert len(table.ranges.holding("k100")) > 1
    with PageReader(table, cached_pages=2) as reader:
        for _ in range(2):
            rows_by_key = reader.rows(
                ["", "k", "z", *(f"k{n:03d}" for n in range(600))]
            )
            assert {
                key: rows["value"].tolist() for key, rows in rows_by_key.items()
            } == VALUES


def test_lookup_reads_only_matching_pages_and_caches_them_until_evicted(spark, path):
    with PageReader(PagedTable.open(spark, path), cached_pages=4) as reader:
        for _ in range(3):
            reader.rows(["k400"])
        assert reader.pages_read <= 2
        reader.rows(["k100"])
        pages_read_before = reader.pages_read
        reader.rows(["k400"])
        assert 600 / 16 < pages_read_before < reader.pages_read


def test_files_are_copied_to_executors_when_arrow_cannot_access_them(
    spark, tmp_path, monkeypatch
):
    write_paged(
        small_table(spark, [("a", 1), ("a", 2)], "key string, value int"),
        2,
        f"{tmp_path}/shipped",
    )
    monkeypatch.setattr(paged, "_arrow_location", lambda _: None)
    table = PagedTable.open(spark, f"{tmp_path}/shipped")
    sum_udf = udf(
        lambda key: int(PageReader(table).rows([key])[key]["value"].sum()), "int"
    )
    assert (
        table.system is None
        and spark.range(1).select(sum_udf(lit("a"))).first()[0] == 3
    )


def test_arrow_location_is_none_for_unsupported_filesystem():
    assert paged._arrow_location("unheard-of://store/index") is None


def test_cache_evicts_least_recently_used_entries():
    cache, loaded_keys = LruCache(5, len), []
    for keys in (["aa"], ["bb"], ["aa"], ["cc"], ["aa", "bb"], ["far too long", "aa"]):
        assert cache.get(
            keys, lambda missing: loaded_keys.extend(missing) or missing
        ) == dict(zip(keys, keys))
    assert loaded_keys == ["aa", "bb", "cc", "bb", "far too long"]
