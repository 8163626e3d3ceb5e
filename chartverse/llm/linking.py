"""Link the group members that pass a pairwise match test, without materialising every pair in a group.

Each group is split into blocks of bounded size, and a task compares one pair of blocks (a tile) at a time. It
skips members that are already connected and emits at most one link per member.

The first pass compares each block with its parent in a binary tree. This fully resolves small groups and connects
a cluster of mutually similar members of any size at linear cost. The second pass makes the result exact: residual
members, those still outside their group's main component, are compared with all members of the group. In groups
with many residual members, a candidate filter and a splitter first prune pairs that cannot match.
"""

import functools
import itertools
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    concat,
    explode,
    greatest,
    least,
    lit,
    pmod,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from chartverse.llm.characters import returning_memory
from chartverse.llm.components import LINKS_SCHEMA, connected_components
from chartverse.llm.expressions import index_range
from chartverse.llm.groups import skew_join, settle
from chartverse.session import shuffle_partitions

# Takes rows with their payloads and returns a predicate: (row index, other row indices) -> mask of matches.
Matcher = Callable[[pa.RecordBatch], Callable[[int, np.ndarray], np.ndarray]]
# Takes distinct nodes and returns each `node` that may match another of them, with a `weak` flag.
# Two weak nodes never match each other.
CandidateFilter = Callable[[DataFrame], DataFrame]
# Splits materialised members, with their `group`, `load` and `kind`, into smaller groups that may overlap.
# Every matching pair that needed comparing is still compared.
Splitter = Callable[[DataFrame], DataFrame]

_MIN_BLOCK_LOAD = 1 / 8
# Up to this many blocks of residual members are cheaper to compare directly than to prune.
_FEW_BLOCKS = 4
# A member's kind is a bitmask of these flags. Members that share a flag need not be compared.
MAIN, WEAK = 1, 2
MEMBER_KINDS = range(MAIN + WEAK + 1)


def link_groups(
    members: DataFrame,
    payloads: DataFrame,
    matcher: Matcher,
    pruning: tuple[CandidateFilter, Splitter] | None = None,
) -> DataFrame:
    """Return the `connected_components` of all node pairs that share a group and satisfy `matcher`.

    `members` has `group`, `node` and `load`, the fraction of a block that the node fills. `payloads` is
    materialised and has one row per `node` with the columns that the matcher reads. Nodes in different groups may
    also be compared if those groups are already linked. Pairs ruled out by `pruning` may be skipped.
    """
    stored = settle(members, load="coalesce(sum(load), 0D)")
    members, load_per_task = stored.frame, stored.metrics["load"] / shuffle_partitions(
        members.sparkSession
    )
    # Cap first-pass blocks at the average load per task, so that a large group is spread over all tasks.
    n_blocks = ceil(F.sum("load") / min(max(load_per_task, _MIN_BLOCK_LOAD), 1.0))
    sizes = members.groupBy("group").agg(
        F.count("*").alias("n_rows"), n_blocks.alias("n_blocks")
    )
    large = settle(sizes.filter(col("n_blocks") > 2))
    placed = (
        skew_join(members, large, "group", "left")
        if large.n_rows
        else members.withColumn("n_blocks", lit(1))
    )
    first_pass = placed.select(
        "node", col("node").alias("component"), _tree_tiles().alias("tiles")
    )
    components = connected_components(_links(first_pass, payloads, matcher))
    if not large.n_rows:
        return components
    regrouped = _regroup_by_main_component(
        placed.filter(col("n_blocks").isNotNull()), components
    )
    second_pass = _build_remaining_tiles(_prune_members(regrouped, pruning))
    return connected_components(
        components.union(_links(second_pass, payloads, matcher))
    )


def _block_id(n_blocks: Column) -> Column:
    return pmod(xxhash64("group", "node"), n_blocks)


def _tree_tiles() -> Column:
    """Return a member's tile IDs. Tile t pairs block t with its parent (t - 1) // 2; an unsplit group is one tile."""
    n_blocks = coalesce("n_blocks", lit(1))
    block = _block_id(n_blocks)
    tile_indices = F.filter(
        array(block, 2 * block + 1, 2 * block + 2),
        lambda tile: (tile < n_blocks) & ((tile > 0) | (n_blocks == 1)),
    )
    return transform(tile_indices, lambda tile: xxhash64("group", tile))


def _regroup_by_main_component(members: DataFrame, components: DataFrame) -> DataFrame:
    """Add each member's current `component` and re-key each group by its main (largest) component.

    Groups with the same main component are merged so that it is processed only once.
    """
    labelled = members.join(components, "node", "left")
    labelled = settle(
        labelled.select(
            "group", "node", "load", coalesce("component", "node").alias("component")
        )
    ).frame
    sizes = labelled.groupBy("group", "component").count().groupBy("group")
    largest = sizes.agg(
        F.sum("count").alias("n_rows"),
        F.max(struct("count", "component"))["component"].alias("main"),
    )
    regrouped = skew_join(labelled, settle(largest), "group").select(
        col("main").alias("group"), "node", "load", "component"
    )
    return settle(regrouped.distinct()).frame


def _prune_members(
    members: DataFrame, pruning: tuple[CandidateFilter, Splitter] | None
) -> DataFrame:
    """Add `kind` and drop members that cannot match. Only groups with many residual members are pruned."""
    is_residual = col("component") != col("group")
    members = members.withColumn("kind", when(is_residual, 0).otherwise(MAIN))
    if pruning is None:
        return members
    residual_load = F.sum(when(is_residual, col("load"))).alias("loose_load")
    sizes = members.groupBy("group").agg(F.count("*").alias("n_rows"), residual_load)
    oversized_groups = settle(sizes.filter(col("loose_load") > _FEW_BLOCKS))
    if not oversized_groups.n_rows:
        return members
    (filter_candidates, split), joined = pruning, skew_join(
        members, oversized_groups, "group", "left"
    )
    to_prune = joined.filter("loose_load IS NOT NULL")
    others = joined.filter("loose_load IS NULL")
    candidates = to_prune.join(
        filter_candidates(to_prune.select("node").distinct()), "node"
    )
    candidates = candidates.withColumn(
        "kind", col("kind") + when(col("weak"), WEAK).otherwise(0)
    )
    return settle(
        split(settle(candidates.select(*members.columns)).frame).union(
            others.select(*members.columns)
        )
    ).frame


def _build_remaining_tiles(members: DataFrame) -> DataFrame:
    """Build a tile for each pair of blocks in a group, unless both are in its main component or both are weak.

    Each block holds members of one kind, and a group's blocks are numbered in order of kind.
    """
    kind = col("kind")
    blocks_per_kind = (
        ceil(F.sum(when(kind == k, col("load")).otherwise(0.0))).cast("int")
        for k in MEMBER_KINDS
    )
    sizes = members.groupBy("group").agg(
        F.count("*").alias("n_rows"), array(*blocks_per_kind).alias("n_blocks")
    )

    n_blocks = col("n_blocks")
    offsets = array(
        *itertools.accumulate((n_blocks[k] for k in MEMBER_KINDS), initial=lit(0))
    )

    def get_candidate_blocks(other_kind: int) -> Column:
        count = when(kind.bitwiseAND(other_kind) == 0, n_blocks[other_kind])
        return transform(
            index_range(count),
            lambda index: (offsets[other_kind] + index).cast("bigint"),
        )

    placed = skew_join(members, settle(sizes), "group").withColumns(
        {
            "block": offsets[kind] + _block_id(n_blocks[kind]),
            "opposite": concat(*map(get_candidate_blocks, MEMBER_KINDS)),
        }
    )
    # Every tile also compares members within each block, so only an unpaired block needs its own tile.
    paired_blocks = F.filter(
        "opposite", lambda other: (other != col("block")) | (size("opposite") == 1)
    )
    tiles = transform(
        paired_blocks,
        lambda other: xxhash64(
            "group", least("block", other), greatest("block", other)
        ),
    )
    return placed.filter(size("opposite") > 0).select(
        "node", "component", tiles.alias("tiles")
    )


def _links(placed: DataFrame, payloads: DataFrame, matcher: Matcher) -> DataFrame:
    rows = (
        placed.join(payloads, "node").withColumn("tile", explode("tiles")).drop("tiles")
    )
    partitioned = rows.repartition("tile").sortWithinPartitions("tile", "node")
    return partitioned.mapInArrow(
        returning_memory(functools.partial(_link_tiles, matcher)), LINKS_SCHEMA
    )


def _align_batches_to_tiles(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows that are sorted by tile so that no tile spans two batches."""
    pending = []
    for batch in batches:
        rows = pa.concat_batches([*pending, batch]) if pending else batch
        tiles = rows["tile"].to_numpy()
        last_tile_start = int(np.searchsorted(tiles, tiles[-1]))
        if last_tile_start:
            yield rows[:last_tile_start]
        pending = [rows[last_tile_start:]]
    yield from pending


def _link_tiles(
    matcher: Matcher, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for rows in _align_batches_to_tiles(batches):
        is_match = matcher(rows)
        tiles = rows["tile"].to_numpy()
        original = rows["component"].to_numpy()
        merged = original.copy()
        for start, end in itertools.pairwise(
            [0, *(np.flatnonzero(tiles[1:] != tiles[:-1]) + 1).tolist(), len(tiles)]
        ):
            labels = merged[start:end]
            for row in range(start, end - 1):
                candidates = (
                    (merged[row + 1 : end] != merged[row]).nonzero()[0] + row + 1
                )
                if len(candidates):
                    matched_labels = merged[candidates[is_match(row, candidates)]]
                    labels[(labels[:, None] == matched_labels).any(axis=1)] = merged[
                        row
                    ]
        yield pa.record_batch(
            {
                "node": original[merged != original],
                "component": merged[merged != original],
            }
        )
