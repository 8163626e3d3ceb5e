"""Tests for exact deduplication: the reference SQL, edge cases and index persistence across batches."""

import random

from chartverse.llm import jobs
from chartverse.llm.documents import apply_dedup_decisions
from chartverse.llm.exact_dedup import DigestIndex
from tests.llm.corpus import EDGE_CASE_ROWS, documents, with_conflicting_columns
from tests.support import (
    assert_same_rows,
    reference_sql_result,
    executed_plans,
    plan_operators,
)


def index_side_operators(plans: list[str]) -> list[str]:
    """Return the plan operators between the single index scan and its sort-merge join with the batch."""
    (join_plan,) = (plan for plan in plans if "Bucketed: true" in plan)
    operators = plan_operators(join_plan)
    assert operators.count("SortMergeJoin") == 1 and operators.count("Scan") == 2
    return operators[operators.index("Scan") + 1 : -1]


def test_job_matches_reference_sql(spark, sample_dir):
    columns, expected = reference_sql_result("exact_duplicates", sample_dir)
    result = jobs.exact_duplicates(spark, sample_dir)
    assert result.columns == columns
    assert_same_rows(result, expected)


def test_handles_edge_case_rows(spark, tmp_path):
    docs = with_conflicting_columns(documents(spark, EDGE_CASE_ROWS))
    decisions = DigestIndex(spark, str(tmp_path)).add(docs)
    blank = [(1, 3, 3, False), (2, 3, 3, False), (3, 3, 3, True)]
    tied = [(6, 6, 2, True), (7, 6, 2, False)]
    unique = [
        (doc_id, doc_id, 1, True) for doc_id in (4, 5, 9, 9, -(2**63), None, None)
    ]
    assert_same_rows(
        decisions.drop("digest"), [*blank, *tied, *[(8, 8, 2, True)] * 2, *unique]
    )
    deduplicated_df = apply_dedup_decisions(docs, decisions)
    assert deduplicated_df.columns == docs.columns
    assert_same_rows(
        (row[:5] for row in deduplicated_df.collect()),
        {row for row in EDGE_CASE_ROWS if row[0] not in (1, 2, 7)},
    )


def test_deduplicates_incremental_batches_without_shuffling_the_index(spark, tmp_path):
    path = f"{tmp_path}/it's an index"
    with DigestIndex(spark, path, n_buckets=2) as index:
        assert index.add(documents(spark, [])).isEmpty()
        index.add(documents(spark, [(10, "old"), (11, "other")]))
    assert not spark.catalog.tableExists(index.table)

    next_batch = documents(spark, [(1, "o l d"), (2, "new"), (3, "n e w")])
    expected = [(1, 10, 1, False), (2, 3, 2, False), (3, 3, 2, True)]
    with executed_plans(spark) as plans:
        assert_same_rows(
            DigestIndex(spark, path, n_buckets=5).add(next_batch).drop("digest"),
            expected,
        )
    assert "Exchange" not in index_side_operators(plans)

    compacted_index = index.compacted(f"{tmp_path}/copy", n_buckets=1)
    assert len(compacted_index.entries().inputFiles()) == 1
    with executed_plans(spark) as plans:
        assert_same_rows(compacted_index.add(next_batch).drop("digest"), expected)
    assert not {"Exchange", "Sort"} & set(index_side_operators(plans))
    assert_same_rows(compacted_index.entries().select("keep_id"), [(10,), (11,), (3,)])


def test_random_batches_match_in_memory_reference(spark, tmp_path):
    rng = random.Random(0)
    index = DigestIndex(spark, str(tmp_path))
    keep_ids = {}
    for start_id in (200, 0, 100):
        rows = [
            (n, "".join(rng.choices("aé\xa0 \t\n", k=rng.randrange(8))))
            for n in range(start_id, start_id + 100)
        ]
        normalized = {doc_id: b"".join(text.encode().split()) for doc_id, text in rows}
        for doc_id, _ in sorted(rows, key=lambda row: (-len(row[1]), row[0])):
            keep_ids.setdefault(normalized[doc_id], doc_id)
        expected = [
            (n, keep_ids[text], [*normalized.values()].count(text), keep_ids[text] == n)
            for n, text in normalized.items()
        ]
        assert_same_rows(index.add(documents(spark, rows)).drop("digest"), expected)
    assert_same_rows(
        index.entries().select("keep_id"), [(doc_id,) for doc_id in keep_ids.values()]
    )
    assert len(index.entries().inputFiles()) <= 3 * index.n_buckets
