"""Skew-safe joins and joins with cardinality validation."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    least,
    lit,
    sequence,
    spark_partition_id,
)

from chartverse.operators.sizing import Sized, measure
from chartverse.scratch import materialize
from chartverse.session import parallelism

# Number of most frequent keys to salt. Any other key accounts for at most 1 / _SALTED_KEYS of the rows.
_SALTED_KEYS = 1000

# Whether the left and right sides must have unique keys, by join cardinality.
_UNIQUE_SIDES = {
    "one_to_one": (True, True),
    "one_to_many": (True, False),
    "many_to_one": (False, True),
}


class DataValidationError(ValueError):
    """Raised when rows violate a constraint that a job depends on."""


def require_empty(violations: DataFrame, rule: str) -> None:
    """Raise `DataValidationError` with a few example rows if `violations` is not empty."""
    examples = violations.take(5)
    if examples:
        raise DataValidationError(f"{rule}; found {[row.asDict() for row in examples]}")


def find_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return duplicate keys with their row count as `n_values`. Null keys never match, so they are ignored."""
    counts = (
        df.dropna(subset=list(keys)).groupBy(*keys).agg(count("*").alias("n_values"))
    )
    return counts.filter(col("n_values") > 1)


def validated_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: str = "left",
    validate: str = "one_to_one",
) -> DataFrame:
    """Equi-join two DataFrames, raising instead of fanning out if a side that must be unique has duplicate keys."""
    for name, side, must_be_unique in zip(
        ("left", "right"), (left, right), _UNIQUE_SIDES[validate]
    ):
        if must_be_unique:
            require_empty(
                find_duplicate_keys(side, on),
                f"A {validate} join needs unique keys on the {name}",
            )
    return left.join(right, list(on), how)


def _broadcast_lookup_join(
    facts: DataFrame, table: DataFrame, on: list[str], how: str
) -> DataFrame:
    dtypes = dict(facts.dtypes)
    if any(dtypes[key] != "string" for key in on):
        return facts.join(broadcast(table), on, how)
    # Tasks sharing a broadcast table probe it several times faster with a numeric key than a string key. The
    # strings are still compared, using BETWEEN because Spark would add an equality predicate to the hash key.
    lookup_keys = [f"_{key}" for key in on]
    hash_condition = f"xxhash64({', '.join(on)}) = xxhash64({', '.join(lookup_keys)})"
    join_condition = " AND ".join(
        [hash_condition, *(f"{key} BETWEEN _{key} AND _{key}" for key in on)]
    )
    renamed = table.withColumnsRenamed(dict(zip(on, lookup_keys)))
    return facts.join(broadcast(renamed), expr(join_condition), how).drop(*lookup_keys)


def _salted_join(
    facts: DataFrame, table: DataFrame, on: list[str], how: str
) -> DataFrame:
    facts = materialize(facts)
    n_salts = least("count", lit(parallelism(facts.sparkSession)))
    top_key_counts = (
        facts.groupBy(*on).count().orderBy(desc("count"), *on).limit(_SALTED_KEYS)
    )
    hot_keys = broadcast(
        materialize(top_key_counts.select(*on, n_salts.alias("_salts")))
    )
    salt_count = coalesce("_salts", lit(1))
    salted = facts.join(hot_keys, on, "left").withColumn(
        "_salt", spark_partition_id() % salt_count
    )
    replicated = table.join(hot_keys, on, "left").withColumn(
        "_salt", explode(sequence(lit(0), salt_count - 1))
    )
    return (
        salted.drop("_salts")
        .join(replicated.drop("_salts"), [*on, "_salt"], how)
        .drop("_salt")
    )


def skew_safe_join(
    facts: DataFrame, table: Sized, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `facts`, whose keys may be heavily skewed, to a lookup table with few rows per key.

    Supports inner joins and all left join types. A small table is broadcast. Otherwise hot keys are salted:
    their fact rows stay spread across partitions, and only the lookup rows for those keys are replicated.
    Spark's built-in skew handling is not enough here, as it does not apply when one side comes directly from
    an aggregation on the join key. Output column order is not guaranteed.
    """
    return (_broadcast_lookup_join if table.is_small else _salted_join)(
        facts, table.frame, list(on), how
    )


def anti_join(df: DataFrame, exclusions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of `df` whose key is not in `exclusions`. Either side may have any number of duplicates."""
    return skew_safe_join(
        df, measure(exclusions.select(*keys).distinct()), keys, "left_anti"
    )
