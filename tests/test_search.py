"""Tests for vector search and word substitution, checked against brute-force search in NumPy."""

from collections import Counter

import numpy as np
import pytest

from chartverse.operators import cosine, search
from chartverse.operators.pruning import AngularBounds, PrunedSearch
from chartverse.plans import words
from chartverse.session import MAX_BROADCAST_BYTES
from chartverse.sources.tables import read_table
from tests.support import (
    assert_same_rows,
    reference_sql_rows,
    settings,
    table_rows,
    write_tables,
)


class NonZeroWordVectors:
    """The non-zero vectors of a `word_vectors` table."""

    def __init__(self, data_dir: str):
        self.raw = {
            word: np.array(vector)
            for word, vector in sorted(table_rows(data_dir, "word_vectors"))
            if any(vector)
        }
        self.words = list(self.raw)
        self.index = {word: i for i, word in enumerate(self.words)}
        self.units = np.array(
            [vector / np.linalg.norm(vector) for vector in self.raw.values()]
        )

    def cosines(self, vector) -> np.ndarray:
        return self.units @ vector / np.linalg.norm(vector)

    def nearest(self, vector) -> str:
        return self.words[self.cosines(vector).round(9).argmax()]


@pytest.mark.parametrize("k", [1, 40])
def test_ties_are_broken_by_lowest_index_across_tiles_and_batches(k):
    rng = np.random.default_rng(0)
    unit_vectors = cosine.l2_normalize(rng.normal(size=(3000, 5)))[
        rng.integers(3000, size=20_000)
    ]
    neighbor_ids, cosines = cosine.nearest(unit_vectors[:300], unit_vectors, k)
    all_cosines = unit_vectors[:300] @ unit_vectors.T
    assert (
        neighbor_ids == np.argsort(-all_cosines.round(9), axis=1, kind="stable")[:, :k]
    ).all()
    assert np.allclose(
        cosines, np.take_along_axis(all_cosines, neighbor_ids, axis=1), rtol=1e-12
    )


def test_multi_block_search_is_exact(spark, awkward_dir, at_scale, monkeypatch):
    monkeypatch.setattr(search, "_BLOCK_ROWS", 8)
    assert_same_rows(
        words.nearest_words(spark, awkward_dir),
        reference_sql_rows("nearest_words", awkward_dir),
    )


def test_ranks_cosines_correctly_beyond_float32_precision(spark, tmp_path):
    vectors = [(f"w{n}", [1.0, 1e-4 * (9 - n)]) for n in range(10)] + [
        ("huge", [3e38, 3e38]),
        ("tiny", [0.0, 1e-40]),
    ]
    df = read_table(spark, write_tables(tmp_path, word_vectors=vectors), "word_vectors")
    rows = (
        search.nearest_words(df, search.build_search_index(df), 2)
        .orderBy("neighbor_rank")
        .collect()
    )
    assert [row.neighbor for row in rows if row.word == "w9"] == ["w8", "w7"]
    assert [row.neighbor for row in rows if row.word == "tiny"] == ["huge", "w0"]


@pytest.mark.parametrize("tables", ["corpus_dir", "awkward_dir"])
def test_approximate_search_has_at_least_90_percent_recall(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    vectors = NonZeroWordVectors(data_dir)
    rows = (
        words.approx_nearest_words(spark, data_dir)
        .orderBy("word", "neighbor_rank")
        .collect()
    )
    query_words = [
        word
        for word, *_ in reference_sql_rows("corpus_vocabulary", data_dir)
        if word in vectors.raw
    ]
    assert Counter(row.word for row in rows) == dict.fromkeys(query_words, 10)
    hits = 0
    for start in range(0, len(rows), 10):
        (word, *_), ranks, neighbors, cosines = zip(*rows[start : start + 10])
        exact_cosines = vectors.cosines(vectors.raw[word])
        assert ranks == tuple(range(1, 11)) and len(set(neighbors) - {word}) == 10
        assert (
            np.allclose(
                cosines, exact_cosines[[vectors.index[name] for name in neighbors]]
            )
            and max(np.diff(cosines)) < 1e-9
        )
        hits += sum(cosines >= np.partition(exact_cosines, -11)[-11] - 1e-9)
    assert hits / len(rows) >= 0.9


def test_approximate_search_returns_same_results_without_broadcast(spark, tmp_path):
    rng = np.random.default_rng(0)
    # A third of the words share one vector, so one index cell is oversized and several are empty.
    vectors = [
        *rng.normal(size=(600, 6)).tolist(),
        *[[1.0, 2.0, 3.0, 4.0, 5.0, 6.0]] * 300,
    ]
    data_dir = write_tables(
        tmp_path, word_vectors=[(f"w{n}", vector) for n, vector in enumerate(vectors)]
    )
    df = read_table(spark, data_dir, "word_vectors")
    expected = (
        search.approximate_neighbors(df, search.build_search_index(df), 3)
        .drop("neighbor")
        .collect()
    )
    assert len(expected) == 3 * 900
    with settings(spark, {MAX_BROADCAST_BYTES: "0"}):
        assert_same_rows(
            search.approximate_neighbors(df, search.build_search_index(df), 3).drop(
                "neighbor"
            ),
            expected,
        )


def test_approximate_search_returns_all_neighbors_when_fewer_than_k(spark, tmp_path):
    vectors = [("a", [1.0, 0.0]), ("b", [0.0, 1.0]), ("zero", [0.0, 0.0])]
    data_dir = write_tables(
        tmp_path, word_vectors=vectors, stored_lyrics=[("song", "a zero c")]
    )
    assert_same_rows(words.approx_nearest_words(spark, data_dir), [("a", 1, "b", 0.0)])


def test_jitter_adds_independent_gaussian_noise_and_selects_nearest_word(
    spark, awkward_dir, tmp_path
):
    start_tokens = ["w0", "w4", "w998"] * 500 + ["w2", "W0", None]
    prompts = [(prompt_id, token, None) for prompt_id, token in enumerate(start_tokens)]
    data_dir = write_tables(
        tmp_path, prompts=prompts, word_vectors=table_rows(awkward_dir, "word_vectors")
    )
    vectors = NonZeroWordVectors(data_dir)
    *jittered_rows, zero_row, unknown_row, null_row = (
        words.jittered_words(spark, data_dir).orderBy("prompt_id").collect()
    )
    assert [tuple(row[2:]) for row in (zero_row, unknown_row, null_row)] == [
        (None, "w2"),
        (None, "W0"),
        (None, None),
    ]
    assert [row.new_word for row in jittered_rows] == [
        vectors.nearest(row.noisy_vector) for row in jittered_rows
    ]

    noise = np.array(
        [row.noisy_vector - vectors.raw[row.start_token] for row in jittered_rows]
    ) / np.sqrt(0.2)
    assert np.abs(noise.mean(axis=0)).max() < 0.11
    assert np.abs(np.cov(noise.T) - np.eye(25)).max() < 0.15
    assert (noise**4).mean() == pytest.approx(3, abs=0.2)
    assert abs((noise[1:] * noise[:-1]).mean()) < 0.025


def test_jitter_is_deterministic_per_seed(spark, awkward_dir):
    expected = words.jittered_words(spark, awkward_dir, variance=2.0).collect()
    with settings(spark, {MAX_BROADCAST_BYTES: "0"}):
        assert_same_rows(
            words.jittered_words(spark, awkward_dir, variance=2.0), expected
        )
    reseeded_rows = words.jittered_words(
        spark, awkward_dir, variance=2.0, seed=1
    ).collect()
    assert not any(row.noisy_vector and row in expected for row in reseeded_rows)


def make_clustered_vectors(
    n_words: int, n_clusters: int, cluster_std: float
) -> np.ndarray:
    """Generate vectors clustered around random centroids, with 10% of them identical."""
    rng = np.random.default_rng(n_words)
    vectors = rng.normal(size=(n_clusters, 12))[rng.integers(n_clusters, size=n_words)]
    vectors += rng.normal(0, cluster_std, vectors.shape)
    vectors[::10] = vectors[0]
    return vectors.astype(np.float32).astype(float)


@pytest.mark.parametrize("spread, k", [(0.2, 6), (3.0, 6), (0.2, 700)])
def test_angular_bounds_never_prune_a_true_neighbor(spread, k):
    unit_vectors = cosine.l2_normalize(make_clustered_vectors(3000, 30, spread))
    centroids = unit_vectors[:50]
    cells = (unit_vectors @ centroids.T).astype(np.float32).argmax(axis=1)
    min_cosines = np.array(
        [
            (unit_vectors[cells == cell] @ centroid).min(initial=1)
            for cell, centroid in enumerate(centroids)
        ]
    )
    bounds = AngularBounds(centroids, min_cosines)
    all_cosines = unit_vectors[:200] @ unit_vectors.T
    assert (all_cosines < bounds.ceilings(unit_vectors[:200])[1][:, cells]).all()
    neighbor_ids, _ = PrunedSearch(unit_vectors, cells, bounds).nearest(
        unit_vectors[:200], k, np.full(200, -1.0)
    )
    assert (
        neighbor_ids == np.argsort(-all_cosines.round(9), axis=1, kind="stable")[:, :k]
    ).all()


@pytest.mark.parametrize("limits", ["spark", "at_scale"])
def test_pruned_search_matches_brute_force_with_fewer_comparisons(
    spark, request, tmp_path, monkeypatch, limits
):
    request.getfixturevalue(limits)
    monkeypatch.setattr(search, "_BLOCK_ROWS", 500)
    data_dir = write_tables(
        tmp_path,
        word_vectors=[
            (f"w{n}", row)
            for n, row in enumerate(make_clustered_vectors(6000, 40, 0.2))
        ],
    )
    vectors = NonZeroWordVectors(data_dir)
    index = words.word_index(spark, data_dir)
    n_comparisons = spark.sparkContext.accumulator(0)
    cosines = vectors.units @ vectors.units.T - 9 * np.eye(6000)
    expected = [
        (word, rank, vectors.words[neighbor_id], float(word_cosines[neighbor_id]))
        for word, word_cosines in zip(vectors.words, cosines)
        for rank, neighbor_id in enumerate(
            np.argsort(-word_cosines.round(9), kind="stable")[:3], 1
        )
    ]
    assert_same_rows(
        search.pruned_neighbors(index.frame, index, 3, compared=n_comparisons), expected
    )
    assert 0 < n_comparisons.value < 6000**2 / 8


def test_neighbor_graph_handles_small_and_empty_vocabularies(spark, tmp_path):
    small_vocab_dir = write_tables(
        tmp_path / "few",
        word_vectors=[("a", [1.0, 0.0]), ("b", [-1.0, 0.0]), ("zero", [0.0, 0.0])],
    )
    assert_same_rows(
        words.word_neighbor_graph(spark, small_vocab_dir),
        [("a", 1, "b", -1.0), ("b", 1, "a", -1.0)],
    )
    assert words.word_neighbor_graph(
        spark, write_tables(tmp_path / "none", word_vectors=[])
    ).isEmpty()
