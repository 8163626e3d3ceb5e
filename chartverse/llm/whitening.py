"""PCA whitening of embeddings: principal components of a frequency-weighted covariance, scaled to unit variance.

Vectors are deduplicated first. Each distinct vector enters the fit once, weighted by its row count or by one, and
is whitened once; the result is joined back on the vector's hash. Tasks compute partial covariances as matrix
products of centred vectors, so nothing larger than the covariance matrix is collected to the driver.
"""

import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, isnotnull, lit, posexplode, size, struct
from pyspark.sql.types import IntegralType

from chartverse.llm.characters import chunked_udf, lengths_to_offsets
from chartverse.llm.groups import skew_join
from chartverse.operators.arrays import to_list_array, to_matrix
from chartverse.operators.sizing import Sized, measure
from chartverse.scratch import store


@dataclass(frozen=True)
class Moments:
    """Vector statistics: total weight `n`, weighted `sums` (exact for integers) and population `covariance`."""

    n: int
    sums: list[int] | list[float]
    covariance: np.ndarray

    @property
    def identity_error(self) -> float:
        """The maximum absolute element-wise difference between the covariance and the identity matrix."""
        return float(
            np.abs(self.covariance - np.eye(len(self.covariance))).max(initial=0)
        )


def _subtract_mean(
    vectors: pa.Array, n: int, sums: list[int] | list[float]
) -> np.ndarray:
    """Centre the vectors. The rounded mean is subtracted first so integers with a large offset keep their precision."""
    rounded_mean = [round(total / n) for total in sums]
    return (
        to_matrix(vectors)
        - np.array(rounded_mean, float)
        - [(total - n * m) / n for total, m in zip(sums, rounded_mean)]
    )


def _to_int_matrix(vectors: pa.Array) -> np.ndarray:
    return (
        vectors.flatten()
        .to_numpy()
        .astype(np.int64, copy=False)
        .reshape(len(vectors), -1)
    )


def _weighted_sums(weighted_df: DataFrame) -> tuple[int, list[int] | list[float]]:
    """Return the total `weight` and the element-wise weighted sum of `vector`. Tasks emit one row per dimension."""
    is_integral = isinstance(
        weighted_df.schema["vector"].dataType.elementType, IntegralType
    )

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, sums = 0, 0
        for batch in batches:
            weights = batch["weight"].to_numpy()
            x = (_to_int_matrix if is_integral else to_matrix)(batch["vector"])
            if is_integral and np.abs(x, dtype=float).max() * weights.sum() > 2**62:
                weights = weights.astype(object)
                x = x.astype(object)
            n = n + int(weights.sum())
            sums = sums + (weights @ x).astype(object)
        if n:
            totals = pa.array(
                sums.tolist(), pa.decimal128(38, 0) if is_integral else pa.float64()
            )
            yield pa.record_batch(
                {"pos": np.arange(len(sums)), "total": totals, "n": [n] * len(sums)}
            )

    partial_sums = weighted_df.mapInArrow(
        sum_partition,
        f"pos bigint, total {'decimal(38, 0)' if is_integral else 'double'}, n bigint",
    )
    totals = sorted(partial_sums.groupBy("pos").sum("total", "n").collect())
    return totals[0][2] if totals else 0, [
        int(total) if is_integral else total for _, total, _ in totals
    ]


def weighted_moments(df: DataFrame, vector: str, weight: Column) -> Moments:
    """Compute the moments of a materialized column of equal-length vectors in two passes: mean, then covariance."""
    weighted_df = df.select(
        col(vector).alias("vector"), weight.cast("bigint").alias("weight")
    )
    n, sums = _weighted_sums(weighted_df)
    if not sums:
        return Moments(0, [], np.zeros((0, 0)))
    upper = np.triu_indices(len(sums))

    def compute_scatter_matrix(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        products = np.zeros((len(sums), len(sums)))
        for batch in batches:
            centred = _subtract_mean(batch["vector"], n, sums)
            products += centred.T @ (centred * batch["weight"].to_numpy()[:, None])
        if products.any():
            yield pa.record_batch(
                [to_list_array(products[np.triu_indices(len(sums))], 1)], ["products"]
            )

    cells = weighted_df.mapInArrow(
        compute_scatter_matrix, "products array<double>"
    ).select(posexplode("products"))
    summed = (
        cells.groupBy("pos")
        .agg(F.sum("col").alias("product"))
        .toArrow()
        .sort_by("pos")["product"]
    )
    covariance = np.zeros((len(sums), len(sums)))
    if len(summed):
        covariance[upper] = covariance.T[upper] = summed.to_numpy() / n
    return Moments(n, sums, covariance)


@dataclass(frozen=True)
class Whitening:
    """Fitted model: the input `moments`, the leading unit eigenvectors (columns of `axes`) and their `variances`."""

    moments: Moments
    axes: np.ndarray
    variances: np.ndarray

    @classmethod
    def of(cls, moments: Moments, n_components: int) -> "Whitening":
        """Fit from `moments`, dropping zero-variance axes, which cannot be scaled. Each axis's largest loading is positive."""
        variances, axes = np.linalg.eigh(moments.covariance)
        tolerance = 8 * len(variances) * np.finfo(float).eps * variances.max(initial=0)
        leading = np.flatnonzero(variances > tolerance)[::-1][:n_components]
        signs = [np.sign(axis[np.abs(axis).argmax()]) for axis in axes.T[leading]]
        return cls(moments, axes[:, leading] * signs, variances[leading])

    @property
    def explained(self) -> list[float]:
        """The explained variance ratio of each component."""
        return (self.variances / self.moments.covariance.trace()).tolist()

    def project(self, vector: Column | str) -> Column:
        """Whiten a column of vectors with no missing values, including vectors not seen during fitting."""
        n = self.moments.n
        sums = self.moments.sums
        projection = self.axes / np.sqrt(self.variances)

        def whiten(vectors: pa.Array) -> pa.Array:
            return to_list_array(
                (_subtract_mean(vectors, n, sums) @ projection).ravel(), len(vectors)
            )

        return chunked_udf(whiten, "array<double>")(vector)


@dataclass(frozen=True)
class WhiteningResult:
    """Output `rows` with a `whitened` column, the fitted `model`, and the `distinct` results with their weights."""

    rows: DataFrame
    model: Whitening
    distinct: DataFrame

    def identity_error(self) -> float:
        """Recompute the covariance of the whitened vectors and return its maximum deviation from the identity."""
        return weighted_moments(self.distinct, "whitened", col("weight")).identity_error


def quantised(vector: Column | str, scale: int, offset: int) -> Column:
    """Quantise each element c to floor(scale * c) + offset, or null if the result is not representable as int64."""

    def quantise(vectors: pa.Array) -> pa.Array:
        with np.errstate(over="ignore"):
            scaled = np.floor(
                vectors.flatten().to_numpy(zero_copy_only=False).astype(float) * scale
            )
        in_range = np.abs(scaled) < 2.0**63
        floors = np.where(in_range, scaled, 0).astype(np.int64)
        overflows = (floors + offset < floors) != (offset < 0)
        elements = pa.array(floors + offset, mask=~in_range | overflows)
        return pa.ListArray.from_arrays(
            _bounds(vectors), elements, mask=vectors.is_null()
        )

    return chunked_udf(quantise, "array<bigint>")(vector)


def squared_deviation(vector: Column | str, moments: Moments) -> Column:
    """Compute the exact sum of (n * x - sums)**2 for an integer vector x without nulls, or null on int64 overflow."""
    n = moments.n
    floor_mean, remainder = (
        np.array([divmod(total, n) for total in moments.sums], np.int64)
        .reshape(-1, 2)
        .T
    )

    def compute_deviations(vectors: pa.Array) -> pa.Array:
        # Integer arithmetic gives the sum modulo 2**64; a floating-point estimate detects overflow.
        x = _to_int_matrix(vectors)
        deltas = x - floor_mean
        exact, approx = (
            ((d * n - remainder) ** 2).sum(axis=1)
            for d in (deltas, deltas.astype(float))
        )
        overflows = ((deltas < 0) != (x < floor_mean)).any(axis=1)
        return pa.array(exact, mask=overflows | (exact < 0) | (approx > 1.5 * 2**63))

    return chunked_udf(compute_deviations, "bigint")(vector)


def _bounds(vectors: pa.Array) -> np.ndarray:
    """Return each vector's start offset in the flattened values, followed by the final end offset."""
    return lengths_to_offsets(vectors.value_lengths().fill_null(0).to_numpy())


def _hash_vectors(vectors: pa.Array) -> pa.Array:
    """Return each vector's SHA-256 digest, or null if it is null, empty or has a null or non-finite element."""
    elements = vectors.flatten()
    offsets = _bounds(vectors)
    n_finite = np.diff(
        lengths_to_offsets(np.asarray(pc.is_finite(elements).fill_null(False)))[offsets]
    )
    # Adding zero converts -0.0 to 0.0, so both hash the same.
    values = elements.fill_null(0).to_numpy() + 0
    spans = zip(offsets.tolist(), offsets[1:].tolist(), n_finite.tolist())
    digests = [
        sha256(values[start:end]).digest() if 0 < count == end - start else None
        for start, end, count in spans
    ]
    return pa.array(digests, pa.binary())


def _deduplicate_vectors(keyed_df: DataFrame, vector: str, key_col: str) -> Sized:
    """Return each distinct `vector` of the most common length, with its digest `key_col` and row count `n_rows`."""
    groups = keyed_df.groupBy(key_col, col(vector).alias("vector")).agg(
        F.count("*").alias("n_rows")
    )
    distinct = measure(groups, store, ragged="min(size(vector)) < max(size(vector))")
    if not distinct.metrics["ragged"]:
        return distinct
    length_counts = distinct.frame.groupBy(size("vector").alias("length")).agg(
        F.sum("n_rows").alias("n_rows")
    )
    modal_length = length_counts.orderBy(desc("n_rows"), desc("length")).first().length
    return distinct.reshaped(distinct.frame.filter(size("vector") == modal_length))


def whiten_embeddings(
    df: DataFrame,
    vector: str = "embedding",
    *,
    n_components: int = 8,
    count_copies: bool = True,
    **extra_outputs: Callable[[str, Moments], Column],
) -> WhiteningResult:
    """Fit PCA whitening on the numeric array column `vector` and add the components as `whitened`.

    Duplicate vectors all count in the fit, or only once if `count_copies` is false; their rows are kept either way.
    Rows are dropped if the vector is null or empty, has a null or non-finite element, or is not of the most common
    length (the longest on ties). Fewer than `n_components` are returned if the covariance has lower rank, and none
    for empty input or a single distinct vector. Tied variances get arbitrary orthogonal axes, shared by all rows.
    Other columns are preserved unless an output has the same name. Memory is quadratic in the vector length.

    `extra_outputs` defines additional columns, such as `squared_deviation`, computed once per distinct vector.
    """
    key_col, result_col = (
        f"{name}_{uuid.uuid4().hex}" for name in ("digest", "whitened")
    )
    keyed_df = store(
        df.withColumn(key_col, chunked_udf(_hash_vectors, "binary")(vector)).filter(
            isnotnull(key_col)
        ),
        "vectors",
    )
    distinct = _deduplicate_vectors(keyed_df, vector, key_col)
    weight = col("n_rows") if count_copies else lit(1)
    model = Whitening.of(
        weighted_moments(distinct.frame, "vector", weight), n_components
    )

    outputs = {"whitened": model.project("vector")}
    outputs |= {
        name: build_column("vector", model.moments)
        for name, build_column in extra_outputs.items()
    }
    output_struct = struct(*(value.alias(name) for name, value in outputs.items()))
    whitened_df = store(
        distinct.frame.select(key_col, "n_rows", output_struct.alias(result_col)),
        "whitened",
    )
    joined_df = skew_join(
        keyed_df.withColumnRenamed("n_rows", f"{key_col}_n_rows"),
        distinct.reshaped(whitened_df),
        key_col,
    )
    joined_df = joined_df.drop("n_rows").withColumnRenamed(
        f"{key_col}_n_rows", "n_rows"
    )
    df = joined_df.withColumns({name: col(result_col)[name] for name in outputs}).drop(
        key_col, result_col
    )
    return WhiteningResult(
        df, model, whitened_df.select(f"{result_col}.whitened", weight.alias("weight"))
    )
