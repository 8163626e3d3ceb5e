"""Tests for near-deduplication, the Hamming join and connected components against all-pairs comparison."""

import itertools
import random
from collections.abc import Iterable

import numpy as np
import pytest
from pyspark.sql.functions import explode

from chartverse.llm import groups, jobs, linking
from chartverse.llm.components import LINKS_SCHEMA, connected_components
from chartverse.llm.hamming import SignatureLayout, hamming_components
from chartverse.llm.near_dedup import near_duplicates
from chartverse.session import MIN_SLICE_ROWS
from chartverse.sources.tables import small_table
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    random_text,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import assert_same_rows, reference_sql_result, settings


def reference_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    labels = {node: node for node in nodes}
    for src, dst in edges:
        merged_labels = {labels[src], labels[dst]}
        labels |= {
            node: min(merged_labels)
            for node, label in labels.items()
            if label in merged_labels
        }
    return labels


def shingles(text: str | None, size: int) -> set[tuple]:
    words = (text or "").encode().lower().split()
    return {
        tuple(words[i : i + size])
        for i in range(max(len(words) - size + 1, 1))
        if words
    }


def apply_random_edits(text: str, n_edits: int, seed: int) -> str:
    words = text.split(" ")
    for pos in random.Random(seed).sample(range(len(words)), n_edits):
        words[pos] = f"edit{seed}"
    return " ".join(words)


def brute_force_dedup(
    rows: list[tuple], size: int = 5, percent: int = 80
) -> list[tuple]:
    shingle_sets = [(doc_id, shingles(text, size)) for doc_id, text, *_ in rows]
    eligible = [
        (doc_id, shingle_set)
        for doc_id, shingle_set in shingle_sets
        if doc_id is not None and shingle_set
    ]
    pairs = itertools.combinations(eligible, 2)
    edges = [
        (a, b)
        for (a, x), (b, y) in pairs
        if (100 + percent) * len(x & y) >= percent * (len(x) + len(y))
    ]
    components = reference_components((doc_id for doc_id, _ in shingle_sets), edges)
    return [
        (doc_id, len(shingle_set), components[doc_id], components[doc_id] == doc_id)
        for doc_id, shingle_set in shingle_sets
    ]


def page(seed: int, n_unique: int) -> str:
    """Build a text with 80 shared template shingles and `n_unique` seed-specific shingles."""
    return " ".join(
        [random_text(6, 84), *(f"own{seed}x{pos}" for pos in range(n_unique))]
    )


def test_job_matches_reference_sql(spark, corpus_dir):
    columns, expected = reference_sql_result("near_duplicates", corpus_dir)
    result = jobs.near_duplicates(spark, corpus_dir)
    assert result.columns == columns
    assert_same_rows(result, expected)


def test_job_with_default_settings_matches_brute_force_near_threshold(spark, tmp_path):
    # The first pair has 34 of 40 shingles in common, exactly the threshold, and the second 33 of 39.
    texts = [
        random_text(4, 36),
        random_text(4, 42),
        random_text(5, 35),
        random_text(5, 41),
        "two words",
        "TWO  words",
        None,
    ]
    rows = list(
        enumerate(
            texts
            + [
                apply_random_edits(random_text(seed % 9 + 10, 120), seed % 5, seed)
                for seed in range(90)
            ]
        )
    )
    result = jobs.near_duplicates(
        spark, write_corpus(tmp_path, documents=documents(spark, rows).toArrow())
    )
    assert_same_rows(result, brute_force_dedup(rows, size=3, percent=85))


def test_handles_large_clusters_chains_and_edge_case_rows_in_small_blocks(
    spark, monkeypatch
):
    monkeypatch.setattr(groups, "_BROADCAST_GROUPS", 3)
    cluster = [
        apply_random_edits(random_text(2, 150), seed % 6, seed) for seed in range(70)
    ]
    chain = itertools.accumulate(
        range(12),
        lambda text, seed: apply_random_edits(text, 2, seed),
        initial=random_text(3, 150),
    )
    # The first pair has 40 of 50 shingles in common, exactly the threshold, and the second 39 of 49.
    borderline = [
        random_text(4, 44),
        random_text(4, 54),
        random_text(5, 43),
        random_text(5, 53),
    ]
    texts = [
        *cluster,
        *chain,
        *borderline,
        "TIED\ttext  here",
        "É",
        "é",
        apply_random_edits(LONG_TEXT, 900, 0),
    ]
    rows = [*EDGE_CASE_ROWS, *enumerate(texts, 100)]

    expected = brute_force_dedup(rows)
    assert (
        5
        < len(
            {
                component
                for doc_id, _, component, _ in expected
                if doc_id in range(100, 170)
            }
        )
        < 50
    )
    assert_same_rows(
        near_duplicates(with_conflicting_columns(documents(spark, rows)), block_rows=6),
        expected,
    )


@pytest.fixture
def tile_rows(monkeypatch) -> list[int]:
    """Record the number of rows shuffled by each comparison pass."""
    counts, original_links = [], linking._links

    def links_spy(tiled_df, *args):
        counts.append(tiled_df.select(explode("tiles")).count())
        return original_links(tiled_df, *args)

    monkeypatch.setattr(linking, "_links", links_spy)
    return counts


def test_partitions_pages_of_only_shared_paragraphs_without_losing_matches(
    spark, tile_rows
):
    rng = random.Random(0)
    paragraphs = [random_text(100 + n, 4 + 3 * (n % 11)) for n in range(30)]
    samples = [rng.sample(paragraphs, rng.randint(6, 8)) for _ in range(420)]
    samples += [
        [*sample[: n % 6], rng.choice(paragraphs), *sample[n % 6 + 1 :]]
        for n, sample in enumerate(samples[:80])
    ]
    texts = [" ".join([random_text(6, 150), *sample]) for sample in samples]
    rows = [*enumerate(texts), (0, texts[0]), (1, texts[2]), (None, texts[3])]
    expected = brute_force_dedup(rows, size=3, percent=85)
    assert 400 < sum(is_kept for *_, is_kept in expected) < 495
    assert_same_rows(
        near_duplicates(
            documents(spark, rows), shingle_words=3, threshold=0.85, block_rows=4
        ),
        expected,
    )
    # Comparing all 125 blocks pairwise would shuffle 125 rows per page in the second and last passes.
    assert max(tile_rows[1::2]) < 30 * len(rows)


def test_avoids_all_pairs_comparison_for_pages_sharing_a_template(spark, tile_rows):
    near_duplicate_texts = [page(seed, 12 + seed) for seed in (0, 10, 29)]
    rows = list(
        enumerate(
            [
                *(page(seed, 11 + seed % 30) for seed in range(400)),
                *near_duplicate_texts,
            ]
        )
    )
    expected = brute_force_dedup(rows)
    assert sum(is_kept for *_, is_kept in expected) == 400
    assert_same_rows(near_duplicates(documents(spark, rows), block_rows=8), expected)
    # Comparing all 50 blocks pairwise would shuffle about 50 rows per page in the last pass.
    assert len(tile_rows) == 4 and tile_rows[-1] < 2 * len(rows)


@pytest.mark.parametrize("n_own_of_smallest", [0, 4, 10])
def test_candidate_pruning_keeps_pairs_exactly_at_threshold(
    spark, monkeypatch, n_own_of_smallest
):
    monkeypatch.setattr(linking, "_FEW_BLOCKS", 0)
    # Two pages match if they have at most 20 non-template shingles combined.
    texts = [
        page(99, n_own_of_smallest),
        page(98, 10),
        *(page(seed, 11 + seed % 12) for seed in range(48)),
    ]
    duplicate_id_rows = [(102, texts[2]), (103, page(97, 20)), (103, texts[4])]
    rows = [*enumerate(texts, 100), *duplicate_id_rows, (None, texts[5])]
    assert_same_rows(
        near_duplicates(with_conflicting_columns(documents(spark, rows)), block_rows=2),
        brute_force_dedup(rows),
    )


def test_handles_empty_input(spark):
    assert near_duplicates(documents(spark, [])).isEmpty()


@pytest.mark.parametrize("chunk_errors", [1, 2])
def test_hamming_join_finds_pairs_with_mismatches_in_every_chunk(spark, chunk_errors):
    layout = SignatureLayout(
        bits=8,
        chunk_length=5,
        n_chunks=4,
        chunk_errors=chunk_errors,
        radius=4 * chunk_errors + 3,
    )
    rng, hashes = np.random.default_rng(0), []
    for i in range(60):
        original = rng.integers(256, size=layout.n_hashes)
        spread_positions = [
            5 * chunk + pos
            for chunk in range(4)
            for pos in rng.permutation(5)[: chunk_errors + 1]
        ]
        mismatch_positions = rng.permutation(
            spread_positions if i < 40 else layout.n_hashes
        )[: layout.radius + i % 2]
        hashes += [
            original,
            original
            ^ np.isin(np.arange(layout.n_hashes), mismatch_positions)
            * rng.integers(1, 256),
        ]
    rows = list(enumerate(layout.pack(np.array(hashes)).tolist()))
    result = hamming_components(
        small_table(spark, rows, "node bigint, signature array<bigint>"),
        layout,
        block_rows=8,
    )
    assert_same_rows(result, [(node + 1, node) for node in range(0, 120, 4)])


@pytest.mark.parametrize("threshold", [0.5, 0.8, 0.85, 1.0])
def test_pairs_at_threshold_are_within_hamming_radius(threshold):
    layout = SignatureLayout.for_similarity(threshold)
    assert (
        np.random.default_rng(0).binomial(layout.n_hashes, 1 - threshold, 50_000).max()
        <= layout.radius
    )


def test_star_contraction_finds_components_of_paths_and_hubs(spark):
    path = random.Random(0).sample(range(100, 400), 300)
    edges = [
        *itertools.pairwise(path),
        *((50, leaf) for leaf in range(30, 70)),
        (31, 50),
        (80, 81),
    ]
    components = reference_components(itertools.chain(*edges), edges)
    with settings(spark, {MIN_SLICE_ROWS: "1"}):
        result = connected_components(small_table(spark, edges, LINKS_SCHEMA))
    assert_same_rows(
        result, [(node, label) for node, label in components.items() if node != label]
    )
