"""Tests for source mixing: target allocation, sampled word counts and unequal-probability sampling."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col

from chartverse.functions.seeded import DEFAULT_SEED, seeded_uniform
from chartverse.llm import jobs
from chartverse.llm.mixing import cyclic_weights, mix_sources
from chartverse.session import MAX_BROADCAST_BYTES, MIN_SLICE_ROWS
from chartverse.sources.tables import small_table
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    stored_column,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, settings


def reference_targets(sizes: Counter) -> dict:
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights, targets = {
        source: (5, 2, 1)[i % 3] for i, source in enumerate(sorted_sources)
    }, {}
    while True:
        words_per_weight = (sizes.total() - sum(targets.values())) / sum(
            weights.values()
        )
        capped = [
            source
            for source, weight in weights.items()
            if weight * words_per_weight > 3 * sizes[source]
        ]
        if not capped:
            return targets | {
                source: weight * words_per_weight for source, weight in weights.items()
            }
        targets |= {source: 3 * sizes[source] for source in capped}
        weights = {
            source: weight for source, weight in weights.items() if source not in capped
        }


def check_target_ratios(rows: list[tuple]) -> dict:
    """Validate (text, source, report row) tuples against the reference and return sampled/target ratios by source."""
    sizes, sampled_words = Counter(), Counter()
    for text, source, row in rows:
        assert (
            row.size == len((text or "").encode().split())
            and row.taken == row.copies * row.size
        )
        assert 0 <= row.copies <= (3 if row.size else 0)
        sizes[source] += row.size
        sampled_words[source] += row.taken
    targets = reference_targets(sizes)
    assert all(
        (row.source_size, row.target) == pytest.approx((sizes[key], targets[key]))
        for _, key, row in rows
    )
    return {
        source: sampled_words[source] / target
        for source, target in targets.items()
        if target
    }


def test_every_source_is_within_tolerance_of_its_target(spark, corpus_dir):
    texts, sources = (
        stored_column(corpus_dir, "documents", name) for name in ("text", "source")
    )
    rows = jobs.source_mix(spark, corpus_dir).collect()
    ratios = check_target_ratios(
        [(texts[row.doc_id], sources[row.doc_id], row) for row in rows]
    )
    assert len(rows) == len(texts) and list(ratios.values()) == pytest.approx(
        [1] * len(ratios), abs=0.02
    )


def test_mix_with_edge_case_rows_is_independent_of_row_order_and_broadcasting(spark):
    rng = random.Random(0)
    rows = [
        (n, "word " * rng.randint(1, 900), "en", rng.choice(["Z", "é", None]))
        for n in range(100, 400)
    ]
    rows += EDGE_CASE_ROWS
    docs = with_conflicting_columns(documents(spark, rows))
    mix = mix_sources(docs, cyclic_weights(docs, jobs.SOURCE_WEIGHTS))
    report = mix.report().collect()
    ratios = check_target_ratios([(row.text, row.source, row) for row in report])
    assert len(report) == len(rows) and ratios[""] == ratios["books"] == 1
    assert [ratios[source] for source in ("Z", "é", None)] == pytest.approx(
        [1] * 3, abs=0.02
    )

    with settings(spark, {MAX_BROADCAST_BYTES: "0", MIN_SLICE_ROWS: "100"}):
        reordered_df = with_conflicting_columns(documents(spark, rows[::-1]))
        mixed_df = mix_sources(
            reordered_df, cyclic_weights(reordered_df, jobs.SOURCE_WEIGHTS)
        ).documents()
    assert mixed_df.columns == docs.columns
    assert_same_rows(
        (row[:5] for row in mixed_df.collect()),
        [row[:5] for row in report for _ in range(row.copies)],
    )


def test_sample_has_fixed_size_and_is_proportional_to_preference(spark):
    docs = documents(
        spark,
        [
            (n, "same size", None, "web" if n < 4000 else "unwanted", n % 4)
            for n in range(5000)
        ],
    )
    weights = small_table(
        spark, [("web", 1.0), ("absent", 9.0)], "source string, weight double"
    )
    report = (
        mix_sources(docs, weights, share=0.48, preference=col("n_chars"))
        .report()
        .filter("source = 'web'")
    )
    copies = [
        total for _, total in sorted(report.groupBy("n_chars").sum("copies").collect())
    ]
    assert sum(copies) == 2400 and np.divide(copies, 1000) == pytest.approx(
        [0, 0.4, 0.8, 1.2], abs=0.04
    )


def test_assigns_extra_copies_to_smallest_pareto_ranks(spark):
    docs = documents(
        spark, [(n, "same size", None, "web", n % 4 + 1) for n in range(400)]
    )
    uniforms = dict(
        docs.select(
            "doc_id", seeded_uniform(DEFAULT_SEED, "mix", "doc_id", "text")
        ).collect()
    )
    base_copies, extra_probs = zip(
        *(divmod(0.9 * (n % 4 + 1) / 2.5, 1) for n in range(400))
    )
    ranked = sorted(
        range(400),
        key=lambda n: uniforms[n]
        / (1 - uniforms[n])
        / (extra_probs[n] / (1 - extra_probs[n])),
    )
    expected = [
        (n, int(base_copies[n]) + (n in ranked[: round(sum(extra_probs))]))
        for n in range(400)
    ]
    mix = mix_sources(
        docs, cyclic_weights(docs, [1]), share=0.9, preference=col("n_chars")
    )
    assert_same_rows(mix.report().select("doc_id", "copies"), expected)


def test_handles_empty_input(spark):
    docs = documents(spark, [])
    assert mix_sources(docs, cyclic_weights(docs, [1])).report().collect() == []
