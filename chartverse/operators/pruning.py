"""Exact cosine search that prunes cells which cannot contain a nearest neighbour.

The angle between a query and any word in a cell has two lower bounds: the angle to the cell's centroid minus
the cell's radius, and the angle to the hyperplane bisecting that centroid and the query's nearest centroid
(the whole cell lies beyond it). A cell is scanned only if both bounds allow it to match the current k-th best.
"""

from dataclasses import dataclass

import numpy as np

from chartverse.operators.cosine import TIE_DECIMALS, nearest

# Tolerance for ties and for float32 rounding in cell assignment and candidate filtering.
_MARGIN = 1e-5
_WORDS_PER_CHUNK = 4096
_MAX_BOUNDS_PER_BATCH = 2**21


@dataclass(frozen=True)
class AngularBounds:
    """Each cell's unit centroid (`centres`) and the minimum cosine between that centroid and its words (`rims`)."""

    centres: np.ndarray
    rims: np.ndarray

    def groups(self, n_queries: int) -> list[slice]:
        """Return slices that batch the queries to limit the memory used by their bounds."""
        batch_size = max(
            1, min(_MAX_BOUNDS_PER_BATCH // len(self.centres), _WORDS_PER_CHUNK)
        )
        return [
            slice(start, start + batch_size)
            for start in range(0, n_queries, batch_size)
        ]

    def ceilings(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each unit query's nearest cell and, per cell, a strict upper bound on its cosine with any word."""
        cosines = (queries @ self.centres.T).clip(-1, 1)
        nearest_cells = cosines.argmax(axis=1)
        min_cos = self.rims.clip(-1, 1)
        radius_bound = np.where(
            cosines < min_cos,
            cosines * min_cos + np.sqrt((1 - cosines**2) * (1 - min_cos**2)),
            1,
        )
        cosine_gap = (cosines.max(axis=1, keepdims=True) - cosines - _MARGIN).clip(0)
        squared_dist = (2 - 2 * self.centres[nearest_cells] @ self.centres.T).clip(
            _MARGIN
        )
        return (
            nearest_cells,
            np.minimum(
                radius_bound, np.sqrt((1 - cosine_gap**2 / squared_dist).clip(0))
            )
            + _MARGIN,
        )


class PrunedSearch:
    """A pruned `ExactSearch` over `unit_vectors` assigned to `cells`. `compared` counts the pairs evaluated."""

    def __init__(
        self, unit_vectors: np.ndarray, cells: np.ndarray, bounds: AngularBounds
    ):
        self.compared = 0
        self._directions = unit_vectors
        self._bounds = bounds
        order = cells.argsort(kind="stable")
        ids_by_cell = np.split(order, np.flatnonzero(np.diff(cells[order])) + 1)
        chunks = (
            ids[i : i + _WORDS_PER_CHUNK]
            for ids in ids_by_cell
            for i in range(0, len(ids), _WORDS_PER_CHUNK)
        )
        self._slabs = [
            (cells[ids[0]], ids, unit_vectors[ids].T.astype(np.float32, "C"))
            for ids in chunks
        ]

    def nearest(
        self, queries: np.ndarray, k: int, thresholds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and cosines of each query's `k` nearest vectors. Unfilled slots have a cosine of -inf.

        Vectors with a cosine below the query's threshold may be omitted.
        """
        top_ids = np.zeros((len(queries), k), np.int64)
        cosines = np.full((len(queries), k), -np.inf)
        for rows in self._bounds.groups(len(queries)):
            self._improve(
                queries[rows], thresholds[rows].copy(), top_ids[rows], cosines[rows]
            )
        return top_ids, cosines

    def _improve(
        self,
        queries: np.ndarray,
        thresholds: np.ndarray,
        top_ids: np.ndarray,
        cosines: np.ndarray,
    ) -> None:
        (nearest_cells, upper_bounds), queries_f32, k = (
            self._bounds.ceilings(queries),
            queries.astype(np.float32),
            top_ids.shape[1],
        )
        self.compared += upper_bounds.size
        # Scan each query's nearest cell first, since it raises the pruning threshold the most.
        for is_nearest in (True, False):
            for cell, ids, chunk in self._slabs:
                rows = np.flatnonzero(
                    ((nearest_cells == cell) == is_nearest)
                    & (upper_bounds[:, cell] >= thresholds)
                )
                self.compared += len(rows) * len(ids)
                is_candidate = queries_f32[rows] @ chunk >= (
                    thresholds[rows, None] - _MARGIN
                ).astype(np.float32)
                rows = rows[is_candidate.any(axis=1)]
                ids = ids[is_candidate.any(axis=0)]
                if len(rows):
                    positions, exact_cosines = nearest(
                        queries[rows], self._directions[ids], k
                    )
                    merged = np.hstack([top_ids[rows], ids[positions]]), np.hstack(
                        [cosines[rows], exact_cosines]
                    )
                    top_k = np.lexsort((merged[0], -merged[1].round(TIE_DECIMALS)))[
                        :, :k
                    ]
                    top_ids[rows], cosines[rows] = (
                        np.take_along_axis(values, top_k, axis=1) for values in merged
                    )
                    thresholds[rows] = np.maximum(thresholds[rows], cosines[rows, -1])
