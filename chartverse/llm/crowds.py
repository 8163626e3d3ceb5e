"""Split oversized candidate groups ("crowds") by recursive prefix filtering, without losing any similar pair.

Shingles that occur in exactly the same sets, such as those of a shared paragraph, are collapsed into one *feature*
weighted by its shingle count. Features are sorted by ascending frequency. At similarity t, at most a fraction
1 - t of either set is missing from the other, so their first common feature falls within a prefix of that weight.
Each set is assigned to one subgroup per prefix feature, so every similar pair shares a subgroup. Subgroups that
are still oversized are split again on the next common feature, as long as this reduces the comparison cost.
"""

import functools
from collections.abc import Callable
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    bit_xor,
    ceil,
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    least,
    lit,
    posexplode,
    reverse,
    sort_array,
    struct,
    when,
    xxhash64,
    zip_with,
)

from chartverse.llm.expressions import cumulative_sums
from chartverse.llm.groups import skew_join, checkpoint_iteration, settle
from chartverse.llm.linking import MEMBER_KINDS, MAIN, WEAK
from chartverse.operators.joins import skew_safe_join
from chartverse.operators.sizing import Sized, measure
from chartverse.scratch import store

# A group is oversized if its members would be compared against more than this many blocks on average.
_MAX_BLOCK_PAIRS = 8
# Accept a split only if it reduces the comparison cost below this fraction of the original.
_MAX_SPLIT_COST_RATIO = 0.9


def _build_feature_lists(sets_df: DataFrame) -> DataFrame:
    """Return the set `size` and ordered shared `features` for each `node` and `set_key`.

    A feature's `passed` field is the cumulative weight before it. Every list ends with a zero-weight sentinel
    feature, which groups the sets that have no further features in common.
    """
    sets_df = store(
        sets_df.dropDuplicates(["node", "set_digest"]).withColumn(
            "set_key", xxhash64("node", "set_digest")
        )
    )
    postings_df = sets_df.select(
        "node",
        "set_key",
        F.size("shingles").alias("size"),
        explode("shingles").alias("shingle"),
    )
    shingle_stats_df = postings_df.groupBy("shingle").agg(
        count("*").alias("n_holders"), bit_xor("set_key").alias("name")
    )
    features = shingle_stats_df.filter("n_holders > 1").groupBy("n_holders", "name")
    features = measure(
        features.agg(F.min("shingle").alias("shingle"), count("*").alias("weight"))
    )
    features_by_set = skew_safe_join(postings_df, features, ["shingle"]).groupBy(
        "node", "set_key", "size"
    )
    feature_lists_df = features_by_set.agg(
        sort_array(collect_list(struct("n_holders", "name", "weight")), False).alias(
            "listed"
        )
    )

    def build_feature(name: Column, weight: Column, suffix_weight: Column) -> Column:
        return struct(
            name.alias("name"),
            weight.alias("weight"),
            (col("size") - suffix_weight).alias("passed"),
        )

    suffix_weights = cumulative_sums(col("listed.weight"))
    zero = lit(0).cast("bigint")
    sorted_features = reverse(
        zip_with(
            "listed",
            suffix_weights,
            lambda x, total: build_feature(x["name"], x["weight"], total),
        )
    )
    return store(
        feature_lists_df.withColumn(
            "features", array_append(sorted_features, build_feature(zero, zero, zero))
        ).drop("listed")
    )


def _estimate_comparison_cost(members_df: DataFrame) -> Sized:
    """Materialize the members that need comparisons, with their estimated cost.

    `meetings` is the number of blocks a member is compared against, and `crowd` flags oversized groups.
    """
    kind = col("kind")
    block_counts = array(
        *(
            ceil(F.sum(when(kind == k, col("load")).otherwise(0.0)))
            for k in MEMBER_KINDS
        )
    )
    member_counts = array(*(count_if(kind == k) for k in MEMBER_KINDS))
    group_stats_df = members_df.groupBy("group").agg(
        count("*").alias("n_rows"),
        block_counts.alias("blocks"),
        member_counts.alias("counts"),
    )
    cost_by_kind = [
        sum(col("blocks")[other] for other in MEMBER_KINDS if not k & other)
        for k in MEMBER_KINDS
    ]
    is_oversized = sum(
        col("counts")[k] * cost_by_kind[k] for k in MEMBER_KINDS
    ) > _MAX_BLOCK_PAIRS * col("n_rows")
    group_costs_df = group_stats_df.filter("n_rows > 1").select(
        "group",
        "n_rows",
        array(*cost_by_kind).alias("meet"),
        is_oversized.alias("crowd"),
    )
    member_costs_df = skew_join(members_df, settle(group_costs_df), "group").select(
        *members_df.columns, "crowd", expr("meet[kind] meetings")
    )
    return settle(member_costs_df.filter("meetings > 0"), n_crowded="count_if(crowd)")


def _split_by_next_feature(
    members_df: DataFrame, feature_lists_df: DataFrame, threshold: Fraction
) -> DataFrame:
    """Explode each member into one row per candidate next common feature, starting at index `place`.

    `common` is the total weight of the group's features. For two sets with similarity t, the overlap covers at
    least 2t / (1 + t) of the smaller set, so members that have skipped too much to reach it are flagged `WEAK`.
    """
    (numerator, denominator), size = threshold.as_integer_ratio(), col("size").cast(
        "bigint"
    )
    candidates_df = members_df.join(feature_lists_df, ["node", "set_key"]).select(
        "*", posexplode("features").alias("at", "feature")
    )
    max_overlap = size - (col("feature.passed") - col("common"))
    is_weak = (denominator + numerator) * max_overlap < 2 * numerator * size
    return candidates_df.filter(
        (col("at") >= col("place")) & (denominator * max_overlap >= numerator * size)
    ).withColumns(
        {
            "parent": col("group"),
            "group": xxhash64("group", "feature.name"),
            "kind": col("kind").bitwiseAND(MAIN) + when(is_weak, WEAK).otherwise(0),
            "place": least(col("at") + 1, F.size("features") - 1),
            "common": col("common") + col("feature.weight"),
        }
    )


def split_crowds(
    sets_of: Callable[[DataFrame], DataFrame], threshold: Fraction, members: DataFrame
) -> DataFrame:
    """Split oversized groups for a Jaccard `threshold`, for use as a `Splitter`.

    `sets_of` returns the `set_digest` and `shingles` for the given nodes.
    """
    current = _estimate_comparison_cost(store(members))
    result_dfs = [current.frame.filter("NOT crowd")]
    if current.metrics["n_crowded"]:
        oversized_df = current.frame.filter("crowd")
        feature_lists_df = _build_feature_lists(
            sets_of(oversized_df.select("node").distinct())
        )
        initial_state_df = feature_lists_df.selectExpr(
            "node", "set_key", "0 AS place", "0L AS common"
        )
        current = current.reshaped(oversized_df.join(initial_state_df, "node"))
    while current.metrics["n_crowded"]:
        oversized_df = current.frame.filter("crowd")
        subgroups_df = _split_by_next_feature(
            oversized_df, feature_lists_df, threshold
        ).select(*members.columns, "set_key", "place", "common", "parent")
        subgroups_df = _estimate_comparison_cost(settle(subgroups_df).frame).frame
        cost_budget_df = oversized_df.select(
            "group", (col("meetings") * _MAX_SPLIT_COST_RATIO).alias("balance")
        )
        balances_by_group = cost_budget_df.union(
            subgroups_df.select("parent", -col("meetings"))
        ).groupBy("group")
        split_decisions = settle(
            balances_by_group.agg(
                count("*").alias("n_rows"), (F.sum("balance") > 0).alias("split")
            )
        )
        accepted_df = skew_join(
            subgroups_df,
            split_decisions.select("group AS parent", "n_rows", "split"),
            "parent",
        ).filter("split")
        current = checkpoint_iteration(
            accepted_df.select(*subgroups_df.columns), n_crowded="count_if(crowd)"
        )
        result_dfs += [
            skew_join(oversized_df, split_decisions, "group").filter("NOT split"),
            current.frame.filter("NOT crowd"),
        ]
    return store(
        functools.reduce(
            DataFrame.union, (df.select(*members.columns) for df in result_dfs)
        )
    )
