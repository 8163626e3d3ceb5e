"""Helpers for joining rows back to their group aggregates when group sizes are heavily skewed."""

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, desc

from chartverse.operators.sizing import Sized, measure
from chartverse.scratch import materialize, store
from chartverse.session import parallelism

_BROADCAST_GROUPS = 1000
_PARTITION_BYTES = 32 * 2**20


def settle(frame: DataFrame, **metrics: str) -> Sized:
    """Measure a DataFrame and coalesce it according to its size, since unions accumulate partitions."""
    sized = measure(frame, **metrics)
    n_partitions = max(
        parallelism(frame.sparkSession), math.ceil(sized.n_bytes / _PARTITION_BYTES)
    )
    return sized.reshaped(sized.frame.coalesce(n_partitions))


def checkpoint_iteration(frame: DataFrame, **metrics: str) -> Sized:
    """Write a DataFrame to storage and `measure` it for the next iteration of a loop.

    A Spark checkpoint inherits the plan's size estimate, which for a join is the product of both sides. That
    estimate would grow with each iteration until query planning hangs. A written table is sized from its files.
    """
    return measure(frame, store, **metrics)


def skew_join(df: DataFrame, groups: Sized, key: str, how: str = "inner") -> DataFrame:
    """Inner- or left-join a materialized `df` to `groups`, which has one narrow row per `key` with its count `n_rows`.

    The 1,000 largest groups are broadcast to avoid shuffling hot keys. Only the remaining rows are
    shuffled, and none of their keys accounts for more than 0.1% of the table.
    """
    if groups.n_rows <= _BROADCAST_GROUPS:
        return df.join(broadcast(groups.frame), key, how)
    hot_groups = broadcast(
        materialize(groups.frame.orderBy(desc("n_rows"), key).limit(_BROADCAST_GROUPS))
    )
    remaining = df.join(hot_groups, key, "left_anti").join(groups.frame, key, how)
    return df.join(hot_groups, key).unionByName(remaining)
