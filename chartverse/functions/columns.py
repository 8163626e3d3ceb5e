"""Helpers to avoid repeated evaluation of expensive column expressions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode


def with_pushdown_barrier(
    df: DataFrame, col_name: str, expr: Column | None = None
) -> DataFrame:
    """Block predicate pushdown on `col_name`, setting the column to `expr` if provided.

    Spark pushes a filter below a projection by inlining the column's expression at every reference
    in the predicate, which multiplies the cost of expensive string operations. A filter on a generator's
    output cannot be pushed below it, so exploding a single-element array acts as a no-op barrier.
    """
    return df.withColumn(
        col_name, explode(array(col(col_name) if expr is None else expr))
    )
