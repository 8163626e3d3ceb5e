"""An inverted file (IVF) index of word vectors. Queries probe only the nearest spherical k-means cells.

Each k-means iteration is a Spark job over all vectors. The number of cells is the square root of the vector
count, and only the centroids are collected to the driver: a few megabytes even for a billion words.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrow_udf, count, desc, get, percentile

from chartverse.functions.seeded import seeded_uniform
from chartverse.operators.arrays import to_list_array, to_matrix
from chartverse.operators.cosine import nearest, l2_normalize
from chartverse.operators.ordering import top_per_group
from chartverse.operators.pruning import AngularBounds
from chartverse.operators.sizing import Sized
from chartverse.scratch import materialize
from chartverse.session import parallelism

_CLUSTERING_STEPS = 4
_CALIBRATION_QUERIES = 400
_SCORE_BATCH_SIZE = 500_000
_MIN_TASK_ROWS, _MAX_TASK_ROWS = 10_000, 500_000


@dataclass(frozen=True)
class Cells:
    """Each cell's unit centroid and word count, and the minimum number of cells to probe per query."""

    centres: np.ndarray
    sizes: np.ndarray
    depth: int = 1

    def homes(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return the ID of the nearest cell for each unit vector."""
        return np.concatenate(
            [scores.argmax(axis=1) for scores in self._closeness(unit_vectors)]
        )

    def home_of(self, vector_column: str) -> Column:
        """Return a column with the ID of the nearest cell for each vector in `vector_column`."""

        def assign_cells(vectors: pa.Array) -> pa.Array:
            return pa.array(self.homes(l2_normalize(to_matrix(vectors))))

        return arrow_udf(assign_cells, "bigint")(vector_column)

    def probes(self, queries: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return paired query indices and cell IDs: the `depth` nearest cells, or more to cover `k` words."""
        n_probes, cell_ids = [], []
        for scores in self._closeness(queries):
            probe_order = np.argsort(-scores, axis=1)
            n_probes.append(
                np.maximum(
                    (self.sizes[probe_order].cumsum(axis=1) < k).sum(axis=1) + 1,
                    self.depth,
                )
            )
            cell_ids.append(
                probe_order[np.arange(len(self.sizes)) < n_probes[-1][:, None]]
            )
        return np.repeat(
            np.arange(len(queries)), np.concatenate(n_probes)
        ), np.concatenate(cell_ids)

    def _closeness(self, unit_vectors: np.ndarray) -> Iterator[np.ndarray]:
        batch_size = max(1, _SCORE_BATCH_SIZE // len(self.centres))
        for start in range(0, len(unit_vectors), batch_size):
            # Round to float32 so identical centroids tie regardless of batch shape, and the first is selected.
            yield (unit_vectors[start : start + batch_size] @ self.centres.T).astype(
                np.float32
            )


def _cluster(index: Sized, seed: int) -> tuple[Cells, DataFrame, np.ndarray]:
    """Run spherical k-means and return the cells, the materialized vectors and a random calibration sample."""
    n_cells = math.isqrt(index.n_rows)
    sample = _sample_unit_vectors(index, n_cells + _CALIBRATION_QUERIES, seed)
    min_partitions = min(
        parallelism(index.frame.sparkSession), math.ceil(index.n_rows / _MIN_TASK_ROWS)
    )
    n_partitions = max(min_partitions, index.n_rows // _MAX_TASK_ROWS)
    vectors = materialize(index.frame.select("vector").repartition(n_partitions))

    centroids = sample[:n_cells]
    for _ in range(_CLUSTERING_STEPS):
        cells, sums = _assign_to_centroids(vectors, centroids)
        centroids = l2_normalize(sums + 1e-6 * centroids)
    return cells, vectors, sample[-_CALIBRATION_QUERIES:]


def fit_cells(index: Sized, k: int, recall: float, seed: int) -> Cells:
    """Cluster a non-empty index and tune the probe count to approximate the target `recall` at `k`."""
    cells, vectors, calibration_queries = _cluster(index, seed)
    return replace(
        cells,
        depth=_estimate_probe_count(vectors, cells, calibration_queries, k, recall),
    )


def fit_bounded_cells(
    index: Sized, seed: int
) -> tuple[Sized, np.ndarray, AngularBounds]:
    """Cluster a non-empty index for exact search. Return materialized words with `cell`, cell sizes and bounds."""
    cells = _cluster(index, seed)[0]

    def assign_cells(vectors: pa.Array) -> pa.Array:
        unit_vectors = l2_normalize(to_matrix(vectors))
        ids = cells.homes(unit_vectors)
        return pa.StructArray.from_arrays(
            [ids, (unit_vectors * cells.centres[ids]).sum(axis=1)], ["cell", "cosine"]
        )

    assigned = index.frame.withColumn(
        "place", arrow_udf(assign_cells, "cell bigint, cosine double")("vector")
    )
    members = materialize(assigned.select("word", "vector", "place.*"))
    sizes = np.zeros(len(cells.centres), np.int64)
    min_cosines = np.ones(len(cells.centres))
    for cell_id, size, min_cosine in (
        members.groupBy("cell").agg(count("*"), F.min("cosine")).collect()
    ):
        sizes[cell_id], min_cosines[cell_id] = size, min_cosine
    return (
        index.reshaped(members.drop("cosine")),
        sizes,
        AngularBounds(cells.centres, min_cosines),
    )


def _sample_unit_vectors(index: Sized, n_samples: int, seed: int) -> np.ndarray:
    random_value = seeded_uniform(seed, "centres", "word")
    candidates = index.frame.filter(random_value * index.n_rows < 2 * n_samples)
    return l2_normalize(
        to_matrix(
            candidates.orderBy(random_value, "word")
            .limit(n_samples)
            .toArrow()["vector"]
        )
    )


def _assign_to_centroids(
    vectors: DataFrame, centroids: np.ndarray
) -> tuple[Cells, np.ndarray]:
    """Assign vectors to their nearest centroid and return the cells and the sum of unit vectors in each."""
    empty_cells = Cells(centroids, np.zeros(len(centroids), np.int64))

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sizes, sums = empty_cells.sizes.copy(), np.zeros_like(centroids)
        for batch in batches:
            unit_vectors = l2_normalize(to_matrix(batch["vector"]))
            cell_ids = empty_cells.homes(unit_vectors)
            sizes += np.bincount(cell_ids, minlength=len(sizes))
            sums += np.transpose(
                [np.bincount(cell_ids, values, len(sizes)) for values in unit_vectors.T]
            )
        yield pa.record_batch(
            {
                "cell": np.arange(len(sizes)),
                "size": sizes,
                "sum": to_list_array(sums.ravel(), len(sums)),
            }
        )

    vector_sum = array(*(F.sum(get("sum", dim)) for dim in range(centroids.shape[1])))
    partials = vectors.mapInArrow(
        aggregate_partition, "cell bigint, size bigint, sum array<double>"
    )
    totals = (
        partials.groupBy("cell")
        .agg(F.sum("size").alias("size"), vector_sum.alias("sum"))
        .toArrow()
        .sort_by("cell")
    )
    return replace(empty_cells, sizes=totals["size"].to_numpy()), to_matrix(
        totals["sum"]
    )


def _estimate_probe_count(
    vectors: DataFrame, cells: Cells, queries: np.ndarray, k: int, recall: float
) -> int:
    """Estimate how many cells to probe to reach `recall`, using an exact search for `queries` as ground truth."""
    cell_ranks = np.argsort(-(queries @ cells.centres.T), axis=1).argsort(axis=1) + 1

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            unit_vectors = l2_normalize(to_matrix(batch["vector"]))
            neighbour_ids, cosines = nearest(queries, unit_vectors, k)
            query_ids = np.arange(len(queries)).repeat(neighbour_ids.shape[1])
            probe_depths = cell_ranks[
                query_ids, cells.homes(unit_vectors[neighbour_ids.ravel()])
            ]
            yield pa.record_batch(
                {"trial": query_ids, "cosine": cosines.ravel(), "depth": probe_depths}
            )

    candidates = vectors.mapInArrow(
        search_partition, "trial bigint, cosine double, depth bigint"
    )
    neighbours = top_per_group(
        candidates, ["trial"], [desc("cosine"), "depth"], k, "rank"
    ).filter("rank > 1")
    return math.ceil(neighbours.agg(percentile("depth", recall)).first()[0] or 1)
