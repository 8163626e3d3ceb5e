"""Column expression helpers for operators that use only built-in Spark functions."""

import json
from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    ceil,
    coalesce,
    from_json,
    get,
    lit,
    log2,
    sequence,
    size,
    transform,
    when,
)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once. Spark would otherwise re-evaluate it per array element."""
    return transform(array(value), lambda bound_value: body(bound_value))[0]


def literal_array(values: Sequence[float | str | None], element_type: str) -> Column:
    """Build a constant array that appears in the query plan as a single literal, regardless of length."""
    return from_json(lit(json.dumps(list(values))), f"array<{element_type}>")


def index_range(count: Column) -> Column:
    """Return an array of the integers in [0, `count`), which is empty if `count` is not positive."""
    return when(count > 0, sequence(lit(0), count - 1)).otherwise(
        array().cast("array<int>")
    )


def cumulative_sums(values: Column) -> Column:
    """Compute the prefix sums of an integer array in log2(n) passes, doubling the offset on each pass."""

    def scan_step(totals: Column, step: Column) -> Column:
        offset = F.pow(lit(2), step).cast("int")
        return transform(
            totals, lambda total, i: total + coalesce(get(totals, i - offset), lit(0))
        )

    return let(
        values,
        lambda arr: aggregate(
            index_range(ceil(log2(size(arr))).cast("int")), arr, scan_step
        ),
    )


def range_bucket(key: Column, boundaries: Sequence[int]) -> Column:
    """Count the `boundaries` that are at most `key` using binary search. They must be sorted ascending."""
    boundary_array = literal_array(boundaries, "bigint")
    strides = literal_array(
        [2**bit for bit in reversed(range(len(boundaries).bit_length()))], "int"
    )
    return aggregate(
        strides,
        lit(0),
        lambda pos, stride: when(
            get(boundary_array, pos + stride - 1) <= key, pos + stride
        ).otherwise(pos),
    )
