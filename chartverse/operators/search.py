"""Exact and approximate cosine similarity search over word vectors.

Each Spark task receives a block of queries and a block of words, compares them by matrix
multiplication and returns only each query's top matches, so word pairs are never materialized as rows.
"""

import itertools
import math
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import Accumulator
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    collect_list,
    exists,
    explode,
    get,
    inline,
    lit,
    pmod,
    posexplode,
    rint,
    sequence,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from chartverse.functions.seeded import DEFAULT_SEED
from chartverse.operators.arrays import not_null_mask, to_list_array, to_matrix
from chartverse.operators.cells import fit_bounded_cells, fit_cells
from chartverse.operators.cosine import (
    TIE_DECIMALS,
    CellSearch,
    ExactSearch,
    nearest,
    l2_normalize,
)
from chartverse.operators.ordering import top_per_group
from chartverse.operators.pruning import AngularBounds, PrunedSearch
from chartverse.operators.sizing import Sized, measure
from chartverse.scratch import materialize
from chartverse.session import parallelism
from chartverse.sources.tables import small_table

_NEIGHBORS_TYPE = "array<struct<neighbor: string, cosine: double>>"
_BLOCK_ROWS = 50_000
# Clustering compares every word with every centroid five times, so it only pays off if queries far outnumber cells.
_QUERIES_PER_CELL = 10


def build_search_index(vectors: DataFrame) -> Sized:
    """Build the index of searchable words, excluding all-zero vectors because their cosine is undefined."""
    return measure(
        vectors.select("word", "vector").filter(
            exists("vector", lambda value: value != 0)
        )
    )


def _directions(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return l2_normalize(to_matrix(vectors))


def _build_neighbor_array(
    vectors: pa.Array, words: pa.Array, top_ids: np.ndarray, cosines: np.ndarray
) -> pa.Array:
    """Convert search results into a list of (neighbor, cosine) structs per query vector."""
    matches = pa.StructArray.from_arrays(
        [words.take(top_ids.ravel()), cosines.ravel()], ["neighbor", "cosine"]
    )
    return to_list_array(matches, len(vectors), not_null_mask(vectors))


def _sorted_words(table: pa.Table) -> tuple[pa.Array, np.ndarray]:
    table = table.sort_by("word")
    return table["word"].combine_chunks(), _directions(table["vector"])


def _brute_force_search(asked: pa.Table, known: pa.Table, k: int) -> pa.Array:
    vectors, (words, unit_vectors) = asked["vector"].combine_chunks(), _sorted_words(
        known
    )
    return _build_neighbor_array(
        vectors, words, *nearest(_directions(vectors), unit_vectors, k)
    )


def _search_cells(
    probes: DataFrame,
    keys: Sequence[str],
    members: DataFrame,
    cell_sizes: Sequence[tuple[float, float]],
    k: int,
    search_fn: Callable[[pa.Table, pa.Table, int], pa.Array] = _brute_force_search,
) -> DataFrame:
    """Return the `k` nearest `members` in the probed cells for each query, identified by `keys`.

    `cell_sizes` holds the estimated probe and member counts per cell. Both sides are split into blocks of
    bounded size and compared with `search_fn`, so a skewed cell is spread across many tasks.
    """
    block_counts = [
        (cell, *(int(n // _BLOCK_ROWS) + 1 for n in sizes))
        for cell, sizes in enumerate(cell_sizes)
    ]
    counts_df = small_table(
        probes.sparkSession,
        block_counts,
        "cell bigint, probe_blocks bigint, member_blocks bigint",
    )

    def group_by_block(
        df: DataFrame, hash_keys: Sequence[str], block_col: str, other_block_col: str
    ) -> GroupedData:
        blocks = df.join(broadcast(counts_df), "cell").select(
            *df.columns,
            pmod(xxhash64(*hash_keys), col(f"{block_col}s")).alias(block_col),
            explode(sequence(lit(0), col(f"{other_block_col}s") - 1)).alias(
                other_block_col
            ),
        )
        # Both sides may derive from the index, so re-alias the columns to avoid ambiguous references in the cogroup.
        return blocks.toDF(*blocks.columns).groupBy(
            "cell", "probe_block", "member_block"
        )

    def search_block(asked: pa.Table, known: pa.Table) -> pa.Table:
        return asked.select(list(keys)).append_column(
            "neighbors", search_fn(asked, known, k)
        )

    schema = StructType(
        [
            *probes.select(*keys).schema,
            *StructType.fromDDL(f"neighbors {_NEIGHBORS_TYPE}"),
        ]
    )
    candidates = (
        group_by_block(probes, keys, "probe_block", "member_block")
        .cogroup(group_by_block(members, ["word"], "member_block", "probe_block"))
        .applyInArrow(search_block, schema)
        .select(*keys, inline("neighbors"))
    )
    top_k = top_per_group(
        candidates,
        keys,
        [rint(col("cosine") * 10**TIE_DECIMALS).desc(), "neighbor"],
        k,
        "rank",
    )
    ranked = sort_array(
        collect_list(struct("rank", struct("neighbor", "cosine").alias("match")))
    )
    return top_k.groupBy(*keys).agg(ranked["match"].alias("neighbors"))


def with_neighbors(
    queries: DataFrame, keys: Sequence[str], vector_col: str, index: Sized, k: int
) -> DataFrame:
    """Add a `neighbors` column with the exact `k` nearest words to `vector_col`, most similar first.

    `keys` must uniquely identify a query. A null vector has null neighbours.
    """
    if index.is_small:
        broadcast_index = queries.sparkSession.sparkContext.broadcast(
            _sorted_words(index.to_arrow())
        )

        def search(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            words = broadcast_index.value[0]
            searcher = ExactSearch(broadcast_index.value[1])
            return (
                _build_neighbor_array(
                    vectors, words, *searcher.nearest(_directions(vectors), k)
                )
                for vectors in batches
            )

        return queries.withColumn(
            "neighbors", arrow_udf(search, _NEIGHBORS_TYPE)(vector_col)
        )
    sized_queries = measure(queries)
    single_cell = lit(0).alias("cell")
    probes = sized_queries.frame.dropna(subset=vector_col).select(
        *keys, col(vector_col).alias("vector"), single_cell
    )
    neighbors = _search_cells(
        probes,
        keys,
        index.frame.select("*", single_cell),
        [(sized_queries.n_rows, index.n_rows)],
        k,
    )
    return sized_queries.frame.join(neighbors, list(keys), "left")


def _query_words(words: DataFrame, index: Sized) -> DataFrame:
    """Return the index rows for `words`, repartitioned across all cores since each row requires a search."""
    return index.frame.join(words.select("word"), "word", "left_semi").repartition(
        parallelism(words.sparkSession)
    )


def _rank_neighbors(results: DataFrame, k: int) -> DataFrame:
    non_self_matches = F.slice(
        F.filter("neighbors", lambda match: match["neighbor"] != col("word")), 1, k
    )
    exploded = results.select(
        "word", posexplode(non_self_matches).alias("index", "match")
    )
    return exploded.select(
        "word",
        (col("index") + 1).alias("neighbor_rank"),
        "match.neighbor",
        "match.cosine",
    )


def nearest_words(words: DataFrame, index: Sized, k: int) -> DataFrame:
    """Return the exact `k` nearest other words, with rank and cosine, for each `word` found in the index.

    Many queries against a large index are delegated to `pruned_neighbors`, which returns the same rows.
    """
    if index.n_rows > _BLOCK_ROWS:
        queries = measure(words.select("word"))
        words = queries.frame
        if queries.n_rows > _QUERIES_PER_CELL * math.isqrt(index.n_rows):
            return pruned_neighbors(words, index, k)
    return _rank_neighbors(
        with_neighbors(_query_words(words, index), ["word"], "vector", index, k + 1), k
    )


def _pruned_search(
    known: pa.Table, bounds: AngularBounds, k: int, compared: Accumulator
) -> Callable[..., pa.Array]:
    """Build a pruned top-`k` search function over the `known` words, whose `home` column holds their cell."""
    known = known.sort_by("word")
    words = known["word"].combine_chunks()
    searcher = PrunedSearch(
        _directions(known["vector"]), known["home"].to_numpy(), bounds
    )

    def search(vectors: pa.Array, thresholds: pa.Array) -> pa.Array:
        compared_before = searcher.compared
        top_ids, cosines = searcher.nearest(
            _directions(vectors), k, thresholds.to_numpy()
        )
        compared.add(searcher.compared - compared_before)
        is_valid = cosines > -np.inf
        matches = pa.StructArray.from_arrays(
            [words.take(top_ids[is_valid]), cosines[is_valid]], ["neighbor", "cosine"]
        )
        return pa.ListArray.from_arrays(
            np.append(0, is_valid.sum(axis=1).cumsum()), matches
        )

    return search


def _search_cell_groups(
    queries: DataFrame,
    members: DataFrame,
    sizes: np.ndarray,
    bounds: AngularBounds,
    k: int,
    compared: Accumulator,
) -> DataFrame:
    """Run a pruned search without broadcasting the index, combining cells into groups of about one block of words.

    Each query first searches its own group to get a cosine threshold, then probes only the groups that may meet it.
    """
    cell_to_group = (np.cumsum(sizes) - sizes) // max(_BLOCK_ROWS // 2, 1)
    group_sizes = np.bincount(cell_to_group, sizes)
    assigned_group = lit(cell_to_group)[col("home").cast("int")]

    def search(asked: pa.Table, known: pa.Table, k: int) -> pa.Array:
        return _pruned_search(known, bounds, k, compared)(
            asked["vector"], asked["floor"]
        )

    def search_groups(probes: DataFrame) -> DataFrame:
        probes = materialize(probes)
        probe_counts = dict(probes.groupBy("cell").count().collect())
        row_counts = [
            (probe_counts.get(group, 0), size) for group, size in enumerate(group_sizes)
        ]
        return _search_cells(
            probes,
            ["word"],
            members.withColumn("cell", assigned_group),
            row_counts,
            k,
            search,
        )

    def find_candidate_groups(vectors: pa.Array, thresholds: pa.Array) -> pa.Array:
        unit_vectors = _directions(vectors)
        thresholds = thresholds.to_numpy()
        groups = []
        for rows in bounds.groups(len(thresholds)):
            is_candidate = (
                bounds.ceilings(unit_vectors[rows])[1] >= thresholds[rows, None]
            )
            groups += [
                np.unique(cell_to_group[cell_mask]) for cell_mask in is_candidate
            ]
        return pa.array(groups, pa.list_(pa.int64()))

    initial_neighbors = search_groups(queries.withColumn("cell", assigned_group))
    threshold = coalesce(get("neighbors.cosine", k - 1), "floor")
    with_thresholds = queries.join(initial_neighbors, "word").select(
        "word", "vector", threshold.alias("floor")
    )
    candidate_groups = arrow_udf(find_candidate_groups, "array<bigint>")(
        "vector", "floor"
    )
    return search_groups(with_thresholds.withColumn("cell", explode(candidate_groups)))


def pruned_neighbors(
    words: DataFrame,
    index: Sized,
    k: int,
    seed: int = DEFAULT_SEED,
    compared: Accumulator | None = None,
) -> DataFrame:
    """Return the same rows as `nearest_words`, skipping the cells that `pruning` rules out.

    The more clustered the vectors, the greater the saving. Tasks add their pair comparison counts to `compared`.
    """
    if not index.n_rows:
        return nearest_words(words, index, k)
    sc = words.sparkSession.sparkContext
    (members, sizes, bounds), compared = fit_bounded_cells(
        index, seed
    ), compared or sc.accumulator(0)
    members = members.select("word", "vector", "cell AS home")
    queries = measure(
        members.frame.join(words, "word", "left_semi").withColumn("floor", lit(-1.0))
    )
    if not members.is_small:
        return _rank_neighbors(
            _search_cell_groups(
                queries.frame, members.frame, sizes, bounds, k + 1, compared
            ),
            k,
        )
    broadcast_index = sc.broadcast(members.to_arrow())

    def search(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        return itertools.starmap(
            _pruned_search(broadcast_index.value, bounds, k + 1, compared), batches
        )

    # Co-locate queries from the same cell: they scan the same cells, so they can share matrix multiplications.
    n_partitions = max(
        parallelism(words.sparkSession), queries.n_rows // (4 * _BLOCK_ROWS)
    )
    colocated = queries.frame.repartitionByRange(
        n_partitions, "home", "word"
    ).sortWithinPartitions("home")
    return _rank_neighbors(
        colocated.withColumn(
            "neighbors", arrow_udf(search, _NEIGHBORS_TYPE)("vector", "floor")
        ),
        k,
    )


def approximate_neighbors(
    words: DataFrame,
    index: Sized,
    k: int,
    recall: float = 0.97,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Approximate `nearest_words`, finding roughly a `recall` fraction of the true neighbours.

    All words are clustered into `cells`, and each query is compared only with the words in its nearest cells.
    """
    if not index.n_rows:
        return nearest_words(words, index, k)
    n_neighbors = min(k + 1, index.n_rows)
    queries = _query_words(words, index)
    cells = fit_cells(index, n_neighbors, recall, seed)
    members = index.reshaped(index.frame.withColumn("cell", cells.home_of("vector")))
    if members.is_small:
        table = members.to_arrow().sort_by(
            [("cell", "ascending"), ("word", "ascending")]
        )
        broadcast_index = words.sparkSession.sparkContext.broadcast(
            table.select(["word", "vector"])
        )

        def search(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            index_words = broadcast_index.value["word"].combine_chunks()
            searcher = CellSearch(
                _directions(broadcast_index.value["vector"]), cells.sizes
            )
            for vectors in batches:
                unit_vectors = _directions(vectors)
                yield _build_neighbor_array(
                    vectors,
                    index_words,
                    *searcher.nearest(
                        unit_vectors,
                        *cells.probes(unit_vectors, n_neighbors),
                        n_neighbors,
                    ),
                )

        return _rank_neighbors(
            queries.withColumn(
                "neighbors", arrow_udf(search, _NEIGHBORS_TYPE)("vector")
            ),
            k,
        )

    def find_candidate_cells(vectors: pa.Array) -> pa.Array:
        query_ids, cell_ids = cells.probes(_directions(vectors), n_neighbors)
        return pa.ListArray.from_arrays(
            query_ids.searchsorted(np.arange(len(vectors) + 1)), cell_ids
        )

    probes = queries.withColumn(
        "cell", explode(arrow_udf(find_candidate_cells, "array<bigint>")("vector"))
    )
    cell_sizes = [(size * cells.depth, size) for size in cells.sizes.tolist()]
    return _rank_neighbors(
        _search_cells(probes, ["word"], members.frame, cell_sizes, n_neighbors), k
    )
