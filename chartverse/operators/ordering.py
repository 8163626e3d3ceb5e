"""Compute ranks, positions and running totals without moving a large group into a single task."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, row_number, spark_partition_id

from chartverse.operators.sizing import Sized, measure
from chartverse.scratch import materialize
from chartverse.session import min_rows_per_partition, parallelism

Order = Sequence[Column | str]

_MAX_SLICE_ROWS = 5_000_000


def top_per_group(
    df: DataFrame, keys: Sequence[str], order: Order, k: int, rank_col: str
) -> DataFrame:
    """Return the first `k` rows of each group, numbered from 1 in `rank_col`.

    For `k` up to 1,000, Spark limits each group to `k` rows per partition before the shuffle.
    """
    ranked = df.withColumn(
        rank_col, row_number().over(Window.partitionBy(*keys).orderBy(*order))
    )
    return ranked.filter(col(rank_col) <= k)


def first_per_group(df: DataFrame, keys: Sequence[str], order: Order) -> DataFrame:
    """Return the first row of each group."""
    return top_per_group(df, keys, order, 1, "_rank").drop("_rank")


def with_positions(
    table: Sized, order: Order, by: Sequence[str] = (), weight: Column | None = None
) -> Sized:
    """Number the rows of each group. The `by` keys must be non-null and `order` must have no ties. Adds:

    - `position`, a consecutive zero-based index, and `group_rows`, the group's row count;
    - `weight_before`, the total `weight` of the preceding rows, and `group_weight`, the group's total.

    The rows are split into range partitions of similar size. Each is numbered independently and then offset
    by the totals of the preceding partitions, so a group may be as large as the table.
    """
    weight = (lit(0) if weight is None else weight).cast("bigint")
    n_partitions = _range_partition_count(table)
    local_window = Window.partitionBy("_slice", *by)
    running_window = local_window.orderBy(*order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    position = row_number().over(running_window).cast("bigint") - 1
    weight_before = F.sum(weight).over(running_window) - weight
    if n_partitions == 1:
        partitioned = table.frame.coalesce(1).withColumn("_slice", spark_partition_id())
        group_rows = count("*").over(local_window)
        group_weight = F.sum(weight).over(local_window)
    else:
        # Range bounds are sampled, so materialize the partitions to keep both downstream steps consistent.
        ranges = table.frame.repartitionByRange(n_partitions, *by, *order)
        partitioned = materialize(ranges.withColumn("_slice", spark_partition_id()))
        partitioned = partitioned.join(
            measure(_partition_offsets(partitioned, by, weight)).hinted(),
            ["_slice", *by],
        )
        partitioned = partitioned.repartitionById(n_partitions, "_slice")
        position = position + col("_rows_before")
        weight_before = weight_before + col("_weight_before")
        group_rows = col("group_rows")
        group_weight = col("group_weight")
    return table.reshaped(
        partitioned.select(
            *table.frame.columns,
            position.alias("position"),
            group_rows.alias("group_rows"),
            weight_before.alias("weight_before"),
            group_weight.alias("group_weight"),
        )
    )


def _range_partition_count(table: Sized) -> int:
    spark = table.frame.sparkSession
    target_parallelism = min(
        math.ceil(table.n_rows / min_rows_per_partition(spark)), parallelism(spark)
    )
    return max(1, target_parallelism, math.ceil(table.n_rows / _MAX_SLICE_ROWS))


def _partition_offsets(
    partitioned: DataFrame, by: Sequence[str], weight: Column
) -> DataFrame:
    """Return offsets and group totals per partition and group. Each window holds only one row per range partition."""
    totals = partitioned.groupBy("_slice", *by).agg(
        count("*").alias("rows"), F.sum(weight).alias("weight")
    )
    running_window = Window.partitionBy(*by).orderBy("_slice")
    group_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return totals.select(
        "_slice",
        *by,
        (F.sum("rows").over(running_window) - col("rows")).alias("_rows_before"),
        (F.sum("weight").over(running_window) - col("weight")).alias("_weight_before"),
        F.sum("rows").over(group_window).alias("group_rows"),
        F.sum("weight").over(group_window).alias("group_weight"),
    )
