"""Tests for embedding whitening against a full-batch NumPy reference. All vectors are synthetic."""

import math

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from chartverse.llm import jobs
from chartverse.llm.whitening import quantised, squared_deviation, whiten_embeddings
from chartverse.sources.tables import small_table
from tests.llm.corpus import CONFLICTING_COLUMNS, with_conflicting_columns, write_corpus

INVALID_VECTORS = [
    None,
    [],
    [1.0, None, 2.0],
    [1.0, math.nan, 2.0],
    [math.inf, 0.0, 1.0],
    [1.0, 2.0],
    [-math.inf] * 3,
]


def brute_force(vectors, n_components: int = 8) -> tuple[np.ndarray, np.ndarray]:
    """Return the whitened vectors and explained variance ratios, computed by SVD."""
    centred = np.array(vectors, float) - np.mean(vectors, axis=0)
    u, sigma, _ = np.linalg.svd(centred, full_matrices=False)
    return (
        u[:, :n_components] * len(centred) ** 0.5,
        (sigma**2 / (sigma**2).sum())[:n_components],
    )


def assert_close_up_to_sign(actual, expected: np.ndarray) -> None:
    actual = np.array(actual)
    np.testing.assert_allclose(
        actual * np.sign((actual * expected).sum(axis=0)), expected, atol=1e-7
    )


def embeddings(spark, vectors):
    return small_table(
        spark, list(enumerate(vectors)), "vec_id bigint, embedding array<double>"
    ).repartition(3)


def stored(folder, vectors) -> str:
    columns = {
        "vec_id": np.arange(len(vectors)),
        "embedding": pa.array(vectors, pa.list_(pa.float32())),
    }
    return write_corpus(folder, embeddings=pa.table(columns))


def test_job_matches_reference_on_generated_embeddings(spark, sample_dir):
    table = pq.read_table(f"{sample_dir}/embeddings.parquet").sort_by("vec_id")
    xs = [
        [math.floor(1024 * entry) + 100_000 for entry in vector]
        for vector in table["embedding"].to_pylist()
    ]
    result = jobs.whitened_embeddings(spark, sample_dir)
    assert [dtype for _, dtype in result.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "bigint",
        "double",
        "double",
        "double",
    ]
    rows, (whitened, explained), sums = (
        sorted(result.collect()),
        brute_force(xs),
        [*map(sum, zip(*xs))],
    )
    assert [row[:4] for row in rows] == [
        (
            vec_id,
            component,
            len(xs),
            sum((len(xs) * entry - total) ** 2 for entry, total in zip(x, sums)),
        )
        for vec_id, x in zip(table["vec_id"].to_pylist(), xs)
        for component in range(1, 9)
    ]
    assert_close_up_to_sign(
        np.reshape([row.whitened for row in rows], (-1, 8)), whitened
    )
    np.testing.assert_allclose(
        [row.explained for row in rows], np.tile(explained, len(xs))
    )
    assert (
        len({row.identity_error for row in rows}) == 1
        and rows[0].identity_error < 1e-12
    )


@pytest.mark.parametrize("count_copies", [True, False])
def test_count_copies_controls_duplicate_weighting(spark, count_copies):
    distinct = (
        np.random.default_rng(0).normal(size=(1200, 4)) * [1, 5, 0.01, 30] + 1e6
    ).tolist()
    vectors = distinct + distinct[:1] * 600 + distinct[1:9] * 3
    result = whiten_embeddings(
        embeddings(spark, vectors), n_components=3, count_copies=count_copies
    )
    whitened = [row.whitened for row in sorted(result.rows.collect())]
    training_vectors = vectors if count_copies else distinct
    assert_close_up_to_sign(
        whitened[: len(training_vectors)], brute_force(training_vectors, 3)[0]
    )
    assert whitened[1200:] == whitened[:1] * 600 + whitened[1:9] * 3
    assert result.distinct.count() == 1200 and result.identity_error() < 1e-9


def test_drops_invalid_vectors_and_zero_variance_components(spark):
    coplanar = [
        [0.0, 0.0, 0.0],
        [1.0, 0.0, 1.0],
        [0.0, 3.0, 3.0],
        [1.0, 1.0, 2.0],
        [1.0, 1.0, 2.0],
    ]
    input_df = with_conflicting_columns(
        embeddings(spark, coplanar + INVALID_VECTORS)
    ).withColumnRenamed("kept", "whitened")
    result = whiten_embeddings(input_df.union(input_df))
    rows = sorted(result.rows.collect())
    assert result.rows.columns == input_df.columns and [
        row.vec_id for row in rows
    ] == sorted([*range(5)] * 2)
    assert_close_up_to_sign(
        [row.whitened for row in rows[::2]], brute_force(coplanar, 2)[0]
    )
    assert {
        row[name] for row in rows for name in CONFLICTING_COLUMNS if name != "kept"
    } == {"extra"}


def test_whitens_components_with_equal_variance(spark):
    result = whiten_embeddings(
        embeddings(spark, [[1.0, 0.0], [-1.0, 0.0], [0.0, 1.0], [0.0, -1.0]])
    )
    assert result.model.explained == [0.5, 0.5] and result.identity_error() < 1e-12


@pytest.mark.parametrize("vectors", [[], INVALID_VECTORS[:5], [[0.5, 0.25]] * 3])
def test_input_without_variance_returns_no_components(spark, tmp_path, vectors):
    assert jobs.whitened_embeddings(spark, stored(tmp_path, vectors)).collect() == []


def test_int64_overflow_does_not_fail_job(spark, tmp_path):
    rows = sorted(
        jobs.whitened_embeddings(
            spark, stored(tmp_path, [[2.0**40], [-(2.0**40)], [0.0], [3e38]])
        ).collect()
    )
    assert [(row.vec_id, row.n, row.deviation) for row in rows] == [
        (0, 3, None),
        (1, 3, None),
        (2, 3, 0),
    ]
    assert [row.whitened for row in rows] == pytest.approx([1.5**0.5, -(1.5**0.5), 0])


@pytest.mark.parametrize("offset", [100_000, -100_000])
def test_quantisation_floors_and_returns_null_for_non_finite_or_overflowing_values(
    spark, offset
):
    def reference_quantise(entry: float | None) -> int | None:
        if entry is None or not math.isfinite(entry * 1024):
            return None
        return x if abs(x := math.floor(entry * 1024) + offset) < 2**63 else None

    vectors = [
        *INVALID_VECTORS,
        [-1e-9, -0.0, 0.9999, 1e308],
        [2.0**53 - 1, 1 - 2.0**53, 2.0**54],
    ]
    actual = sorted(
        embeddings(spark, vectors)
        .withColumn("embedding", quantised("embedding", 1024, offset))
        .collect()
    )
    assert [row.embedding for row in actual] == [
        vector and [*map(reference_quantise, vector)] for vector in vectors
    ]


@pytest.mark.parametrize("centre", [0, 2**62 + 1])
def test_sums_and_deviations_are_exact_up_to_int64_max(spark, centre):
    # With ten vectors, 303,700,049 is the largest offset whose squared deviation fits in int64.
    offsets = [1, 303_700_049, 303_700_050, 450_000_000, 2**63 - 1 - centre]
    xs = [
        [centre + sign * offset, 7 + (offset == 1)]
        for offset in offsets
        for sign in (1, -1)
    ]
    input_df = small_table(
        spark, list(enumerate(xs)), "vec_id bigint, embedding array<bigint>"
    )
    result = whiten_embeddings(input_df, deviation=squared_deviation)
    assert result.model.moments.sums == (sums := [*map(sum, zip(*xs))])
    expected = [
        sum((10 * entry - total) ** 2 for entry, total in zip(x, sums)) for x in xs
    ]
    assert [row.deviation for row in sorted(result.rows.collect())] == expected[:4] + [
        None
    ] * 6
    assert max(expected[:4]) < 2**63 <= min(expected[4:])


def test_positive_and_negative_zero_are_treated_as_duplicates(spark):
    result = whiten_embeddings(
        embeddings(spark, [[0.0], [-0.0], [3.0]]), count_copies=False
    )
    assert [row.whitened for row in sorted(result.rows.collect())] == [
        [-1.0],
        [-1.0],
        [1.0],
    ]
