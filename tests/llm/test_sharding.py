"""Tests for sharding: balanced byte sizes, contiguous slots, and output files that match the manifest."""

import itertools
import re
import zlib
from collections import defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest

from chartverse.llm import jobs
from chartverse.llm.sharding import plan_shards
from chartverse.session import MIN_SLICE_ROWS
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    random_text,
    stored_column,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, executed_plans, settings


def check_and_group_by_shard(manifest: list, rows: list[tuple]) -> dict[int, list]:
    """Validate the manifest against the documents and return its rows grouped by shard, in slot order."""
    contents = [(doc_id, (text or "").encode()) for doc_id, text, *_ in rows]
    assert_same_rows(
        (row[:3] for row in manifest),
        [(key, len(raw) + 8, zlib.crc32(raw)) for key, raw in contents],
    )
    shards = defaultdict(list)
    for row in sorted(manifest, key=lambda row: row.slot):
        assert row.slot == len(shards[row.shard])
        shards[row.shard].append(row)
    return shards


def test_job_balances_shard_sizes_without_python_udfs(spark, corpus_dir):
    with executed_plans(spark) as plans:
        manifest = jobs.shard_manifest(spark, corpus_dir).collect()
    assert not re.search("Python|Arrow|Pandas", " ".join(plans))
    shards = check_and_group_by_shard(
        manifest, stored_column(corpus_dir, "documents", "text").items()
    )
    sizes = np.array(
        [sum(row.size for row in shards[shard_id]) for shard_id in range(24)]
    )
    assert len(shards) == 24 and np.abs(sizes - sizes.mean()).max() < max(
        row.size for row in manifest
    )
    assert {(row.law, row.grown_shard) for row in manifest} == {("bytes", None)}


def test_splits_oversized_duplicate_group_and_colocates_small_groups(spark, tmp_path):
    rows = [
        (n, random_text(n // 2, n // 2 % 20 + 3) if n < 8000 else random_text(0, 10))
        for n in range(12_000)
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    plan = plan_shards(docs, 7)
    with settings(spark, {MIN_SLICE_ROWS: "2500"}):
        shards = check_and_group_by_shard(plan.manifest().collect(), rows)
    sizes = np.array(
        [sum(row.size for row in shards[shard_id]) for shard_id in range(7)]
    )
    assert np.abs(sizes / sizes.mean() - 1).max() <= 0.01
    shard_by_doc_id = {
        row.doc_id: row.shard for shard_rows in shards.values() for row in shard_rows
    }
    assert all(shard_by_doc_id[n] == shard_by_doc_id[n + 1] for n in range(0, 8000, 2))

    plan.write(docs, f"{tmp_path}/shards")
    for shard_id, shard_rows in shards.items():
        files = sorted(tmp_path.glob(f"shards/shard={shard_id}/part-*"))
        written_ids = [
            doc_id
            for file in files
            for doc_id in pq.ParquetFile(file).read()["doc_id"].to_pylist()
        ]
        assert written_ids == [row.doc_id for row in shard_rows]


def test_handles_edge_case_rows_and_empty_input(spark):
    manifest = (
        plan_shards(with_conflicting_columns(documents(spark, EDGE_CASE_ROWS)), 24)
        .manifest()
        .collect()
    )
    assert check_and_group_by_shard(manifest, EDGE_CASE_ROWS).keys() <= set(range(24))
    assert plan_shards(documents(spark, []), 24).manifest().collect() == []


@pytest.mark.parametrize("n_groups", [31, 120])
def test_groups_within_shard_size_are_assigned_unsplit_by_byte_midpoint(
    spark, n_groups
):
    rows = [(n, random_text(n % n_groups, 30)) for n in range(20 * n_groups)]
    shards = check_and_group_by_shard(
        plan_shards(documents(spark, rows), 24).manifest().collect(), rows
    )
    ordered_rows = [row for shard_id in sorted(shards) for row in shards[shard_id]]
    groups = [
        list(members)
        for _, members in itertools.groupby(ordered_rows, lambda row: row.text_crc32)
    ]
    sizes = np.array([sum(row.size for row in members) for members in groups])
    expected = (sizes.cumsum() - sizes / 2) * 24 // sizes.sum()
    assert len(groups) == n_groups and [
        {row.shard for row in members} for members in groups
    ] == [{n} for n in expected]
