"""Cosine similarity kernels that compare queries with word vectors within a single `search` task."""

from collections.abc import Iterator

import numpy as np

# Cosines that are equal to this many decimal places are tied. The lower word index ranks first.
TIE_DECIMALS = 9

_SINGLE_PRECISION_ERROR = 1e-4
_TILE_QUERIES, _TILE_WORDS = 32, 1024
_SLAB_QUERIES, _SLAB_WORDS = 256, 8192


def l2_normalize(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _select_top_k_candidates(
    scores: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row and column indices of each row's top `k` scores, plus any within float32 error of them."""
    rows = np.arange(len(scores))[:, None]
    top_k = (
        scores.argmax(axis=1)[:, None]
        if k == 1
        else np.argpartition(scores, -k, axis=1)[:, -k:]
    )
    thresholds = scores[rows, top_k].min(axis=1) - _SINGLE_PRECISION_ERROR
    scores[rows, top_k] = -np.inf
    ambiguous_rows = np.flatnonzero(scores.max(axis=1) >= thresholds)
    close_rows, close_columns = np.nonzero(
        scores[ambiguous_rows] >= thresholds[ambiguous_rows, None]
    )
    return np.append(rows.repeat(k), ambiguous_rows[close_rows]), np.append(
        top_k, close_columns
    )


def _search_candidates(
    queries: np.ndarray, tiles: list[np.ndarray], k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Run `_select_top_k_candidates` on float32 scores, computed in tiles that fit in the CPU cache."""
    buffer = np.empty((_TILE_QUERIES, sum(tile.shape[1] for tile in tiles)), np.float32)
    candidates = []
    for start in range(0, len(queries), _TILE_QUERIES):
        query_batch = queries[start : start + _TILE_QUERIES].astype(np.float32)
        scores = buffer[: len(query_batch)]
        for i, tile in enumerate(tiles):
            np.matmul(
                query_batch,
                tile,
                out=scores[:, i * _TILE_WORDS : (i + 1) * _TILE_WORDS],
            )
        rows, columns = _select_top_k_candidates(scores, k)
        candidates.append((start + rows, columns))
    return np.concatenate(candidates, axis=1)


def _rerank_candidates(
    queries: np.ndarray,
    unit_vectors: np.ndarray,
    rows: np.ndarray,
    columns: np.ndarray,
    k: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Rerank candidates in float64 and return the top `k` per query. Each query needs at least `k` candidates."""
    cosines = (queries[rows] * unit_vectors[columns]).sum(axis=1)
    order = np.lexsort((columns, -cosines.round(TIE_DECIMALS), rows))
    top_k = order[
        np.searchsorted(rows[order], np.arange(len(queries)))[:, None] + np.arange(k)
    ]
    return columns[top_k], cosines[top_k]


class ExactSearch:
    """Brute-force search over `unit_vectors`, which are cast and tiled once for reuse across searches.

    Duplicate vectors all become candidates together, so vectors are processed in chunks to bound the candidate set.
    """

    def __init__(self, unit_vectors: np.ndarray):
        self._slabs = []
        for start in range(0, len(unit_vectors), _SLAB_WORDS):
            chunk = unit_vectors[start : start + _SLAB_WORDS]
            tiles = [
                chunk[i : i + _TILE_WORDS].T.astype(np.float32, "C")
                for i in range(0, len(chunk), _TILE_WORDS)
            ]
            self._slabs.append((start, chunk, tiles))
        self._size = len(unit_vectors)

    def nearest(self, queries: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and cosines of up to `k` nearest neighbours per unit query, ranked in float64."""
        shape = len(queries), min(k, self._size)
        neighbour_ids = np.zeros(shape, np.int64)
        cosines = np.full(shape, -np.inf)
        for start, chunk, tiles in self._slabs:
            for rows in (
                slice(i, i + _SLAB_QUERIES)
                for i in range(0, len(queries), _SLAB_QUERIES)
            ):
                chunk_k = min(k, len(chunk))
                local_ids, local_scores = _rerank_candidates(
                    queries[rows],
                    chunk,
                    *_search_candidates(queries[rows], tiles, chunk_k),
                    chunk_k
                )
                ids, scores = np.hstack(
                    [neighbour_ids[rows], start + local_ids]
                ), np.hstack([cosines[rows], local_scores])
                top_k = np.argsort(-scores.round(TIE_DECIMALS), axis=1, kind="stable")[
                    :, : shape[1]
                ]
                neighbour_ids[rows], cosines[rows] = (
                    np.take_along_axis(arr, top_k, axis=1) for arr in (ids, scores)
                )
        return neighbour_ids, cosines


def nearest(
    queries: np.ndarray, unit_vectors: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Find up to `k` nearest neighbours per query with a one-off `ExactSearch`."""
    return ExactSearch(unit_vectors).nearest(queries, k)


class CellSearch:
    """Inverted file (IVF) search over `unit_vectors` sorted by cell, where cell n has `sizes[n]` vectors."""

    def __init__(self, unit_vectors: np.ndarray, sizes: np.ndarray):
        self._directions = unit_vectors
        self._sizes = sizes
        self._starts = np.cumsum(sizes) - sizes
        self._cells = [
            cell.T.astype(np.float32, "C")
            for cell in np.split(unit_vectors, self._starts[1:])
        ]

    def nearest(
        self, queries: np.ndarray, query_ids: np.ndarray, cell_ids: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Search like `ExactSearch.nearest`, but query `query_ids[i]` probes only `cell_ids[i]`, nearest cells first.

        Each query's cells must contain at least `k` vectors in total. The k-th best score in its first cell with `k`
        or more vectors is used as a threshold, which prunes nearly all vectors in other cells with one comparison each.
        """
        queries_f32 = queries.astype(np.float32)
        thresholds = np.full(len(queries), -np.inf, np.float32)
        eligible_probes = np.flatnonzero(self._sizes[cell_ids] >= k)
        first_probes = eligible_probes[
            np.unique(query_ids[eligible_probes], return_index=True)[1]
        ]
        for rows, _, scores in self._scores(
            queries_f32, query_ids[first_probes], cell_ids[first_probes]
        ):
            thresholds[rows] = (
                np.partition(scores, -k, axis=1)[:, -k] - _SINGLE_PRECISION_ERROR
            )

        candidates = []
        for rows, start, scores in self._scores(queries_f32, query_ids, cell_ids):
            hits = np.flatnonzero(scores >= thresholds[rows, None])
            if len(hits) > 4 * k * len(rows):
                candidates.append(
                    (
                        rows.repeat(k),
                        start + np.argpartition(scores, -k, axis=1)[:, -k:].ravel(),
                    )
                )
            else:
                candidates.append(
                    (rows[hits // scores.shape[1]], start + hits % scores.shape[1])
                )
        return _rerank_candidates(
            queries, self._directions, *np.concatenate(candidates, axis=1), k
        )

    def _scores(
        self, queries_f32: np.ndarray, query_ids: np.ndarray, cell_ids: np.ndarray
    ) -> Iterator[tuple]:
        """Yield (query indices, cell offset, scores) for bounded batches of queries that probe the same cell."""
        order = cell_ids.argsort(kind="stable")
        probed_cells, group_starts = np.unique(cell_ids[order], return_index=True)
        for cell_id, rows in zip(
            probed_cells.tolist(), np.split(query_ids[order], group_starts[1:])
        ):
            batch_size = max(
                1, _SLAB_QUERIES * _TILE_WORDS // max(self._sizes[cell_id], 1)
            )
            for batch in (
                rows[i : i + batch_size] for i in range(0, len(rows), batch_size)
            ):
                yield batch, self._starts[cell_id], queries_f32.take(
                    batch, axis=0
                ) @ self._cells[cell_id]
