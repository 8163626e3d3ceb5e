"""Tests for closed syncmer selection against a reference that checks each k-mer individually."""

import re

import numpy as np
import pytest
import xxhash
from pyspark.sql.functions import array, lit

from chartverse.llm import jobs, syncmers
from chartverse.llm.syncmers import SyncmerScheme, fingerprint_documents
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    random_text,
    with_conflicting_columns,
)
from tests.support import executed_plans


def spark_hash(symbols: list[str]) -> int:
    value = 42
    for symbol in symbols:
        value = xxhash.xxh64_intdigest(symbol.encode(), value)
    return value - 2**64 * (value >= 2**63)


def reference_anchors(symbols: list[str], k: int, s: int) -> list[tuple[int, int]]:
    smer_hashes = [
        spark_hash(symbols[pos : pos + s]) for pos in range(len(symbols) - s + 1)
    ]
    windows = [
        smer_hashes[pos : pos + k - s + 1] for pos in range(len(symbols) - k + 1)
    ]
    starts = [
        pos
        for pos, hashes in enumerate(windows)
        if min(hashes) in (hashes[0], hashes[-1])
    ]
    return [
        (pos, spark_hash(symbols[pos : pos + k]))
        for pos in starts or [0] * bool(symbols)
    ]


@pytest.mark.parametrize(
    "scheme, symbol",
    [
        (SyncmerScheme(), r"(?a)[^\s漢字]{1,24}|\S"),
        (SyncmerScheme(5, 3, "(?s)."), "(?s)."),
    ],
)
def test_anchors_are_closed_syncmers_with_bounded_gaps(spark, scheme, symbol):
    rows = [
        *EDGE_CASE_ROWS,
        (20, "la " * 50),
        (21, "漢字" * 9),
        *((30 + n, random_text(n, n)) for n in range(16)),
    ]
    actual = fingerprint_documents(
        with_conflicting_columns(documents(spark, rows)), scheme
    ).collect()
    assert len(actual) == len(rows)
    for row in actual:
        expected = reference_anchors(
            re.findall(symbol, row.text or ""), scheme.k, scheme.s
        )
        assert row.anchors == expected and row.fingerprint == sorted(
            {value for _, value in expected}
        )
        assert (
            np.diff([pos for pos, _ in expected]).max(initial=0) <= scheme.k - scheme.s
        )


def test_shared_passage_matches_at_correct_offset_regardless_of_context(spark):
    first = f"{random_text(1, 100)} {random_text(2, 200)}"
    second = f"{random_text(3, 30)}\n{random_text(2, 200)} {random_text(4, 70)}"
    scheme = SyncmerScheme()
    texts = [lit(text).cast("string") for text in (first, second, "", None)]
    fingerprints = [scheme.fingerprint(text) for text in texts]
    similarities = array(
        *(
            syncmers.jaccard_similarity(fingerprints[a], fingerprints[b])
            for a, b in [(0, 0), (0, 1), (0, 2), (2, 3)]
        )
    )
    matches = syncmers.matching_positions(*map(scheme.anchors, texts[:2]))
    similarities, matches = (
        spark.range(1)
        .select(similarities.alias("likenesses"), matches.alias("matches"))
        .first()
    )
    assert similarities == pytest.approx([1, 0.5, 0, 1], abs=0.06)
    assert {position - other_position for position, other_position in matches} == {70}
    assert matches[0].position < 106 and matches[-1].position > 286


def test_job_uses_no_python_udfs_and_empty_input_returns_no_rows(spark, sample_dir):
    with executed_plans(spark) as plans:
        assert all(
            row.fingerprint
            for row in jobs.document_fingerprints(spark, sample_dir).collect()
        )
    assert not re.search("Python|Arrow|Pandas", " ".join(plans))
    assert fingerprint_documents(documents(spark, [])).collect() == []
