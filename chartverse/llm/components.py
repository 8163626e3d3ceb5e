"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, least

from chartverse.llm.groups import skew_join, checkpoint_iteration, settle
from chartverse.operators.sizing import Sized
from chartverse.scratch import materialize
from chartverse.session import min_rows_per_partition

LINKS_SCHEMA = "node bigint, component bigint"

_CHECKSUM = {"checksum": "bit_xor(xxhash64(node, component))"}


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Map each node in an undirected edge list (`node`, `component`) to the minimum node id in its component.

    The minimum node itself is omitted from the output. Each iteration is checkpointed, and the iteration count is
    logarithmic in the longest path length. Once there are too few edges to justify a second task, union-find
    finishes the computation in a single partition.
    """
    edges = _materialize_edges(_orient_edges(edges_df))
    while edges.n_rows > min_rows_per_partition(edges_df.sparkSession):
        large_star_edges = _materialize_edges(
            _orient_edges(_large_star(edges.frame)).distinct()
        )
        prev_edges = edges
        edges = checkpoint_iteration(
            _orient_edges(_small_star(large_star_edges.frame)).distinct(), **_CHECKSUM
        )
        if (edges.n_rows, edges.metrics) == (prev_edges.n_rows, prev_edges.metrics):
            return edges.frame
    return materialize(edges.frame.repartition(1).mapInArrow(_union_find, LINKS_SCHEMA))


def _orient_edges(edges_df: DataFrame) -> DataFrame:
    """Drop self-loops and direct each edge from the larger node id to the smaller."""
    endpoints = (
        greatest("node", "component").alias("node"),
        least("node", "component").alias("component"),
    )
    return edges_df.filter(col("node") != col("component")).select(*endpoints)


def _materialize_edges(edges_df: DataFrame) -> Sized:
    return settle(edges_df, **_CHECKSUM)


def _find_min_neighbours(edges_df: DataFrame) -> Sized:
    return settle(
        edges_df.groupBy("node").agg(
            F.min("component").alias("least"), count("*").alias("n_rows")
        )
    )


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    bidirectional_df = edges_df.union(edges_df.select("component", "node"))
    reversed_df = edges_df.select(
        col("component").alias("node"), col("node").alias("larger")
    )
    joined_df = skew_join(reversed_df, _find_min_neighbours(bidirectional_df), "node")
    return joined_df.select(
        col("larger").alias("node"), least("node", "least").alias("component")
    )


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    min_neighbours = _find_min_neighbours(edges_df)
    neighbours_df = skew_join(edges_df, min_neighbours, "node").select(
        "component", "least"
    )
    return (
        min_neighbours.frame.select("node", "least")
        .union(neighbours_df)
        .toDF("node", "component")
    )


def _union_find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    parents: dict[int, int] = {}

    def find_root(node: int) -> int:
        while node in parents:
            parent = parents[node]
            parents[node] = parents.get(parent, parent)
            node = parents[node]
        return node

    for batch in batches:
        for endpoints in zip(batch["node"].to_pylist(), batch["component"].to_pylist()):
            smaller, larger = sorted(map(find_root, endpoints))
            if smaller != larger:
                parents[larger] = smaller
    if parents:
        yield pa.record_batch(
            {
                "node": list(parents),
                "component": [find_root(node) for node in list(parents)],
            }
        )
