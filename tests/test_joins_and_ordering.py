"""Tests for the join, ordering and sizing operators that distribute large or skewed tables across tasks."""

import random
from itertools import accumulate

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, greatest, lit, spark_partition_id, when

from chartverse.operators.joins import (
    DataValidationError,
    skew_safe_join,
    validated_join,
)
from chartverse.operators.ordering import with_positions
from chartverse.operators.sizing import collect_at_most, measure
from chartverse.session import MAX_BROADCAST_BYTES, MIN_SLICE_ROWS, parallelism
from chartverse.sources.tables import small_table
from tests.support import assert_same_rows, settings


@pytest.mark.parametrize("slice_rows", ["1000", "7"])
def test_positions_and_running_totals(spark, slice_rows):
    rng = random.Random(1)
    rows = [
        (rng.choice("aaaabc"), key, rng.choice([0, 1, 2**31 - 1]))
        for key in rng.sample(range(999), 300)
    ]
    expected = []
    for group in "abc":
        group_rows = sorted((row for row in rows if row[0] == group), reverse=True)
        prefix_sums = list(accumulate((row[2] for row in group_rows), initial=0))
        expected += [
            (*row, n, len(group_rows), prefix_sums[n], prefix_sums[-1])
            for n, row in enumerate(group_rows)
        ]
    with settings(spark, {MIN_SLICE_ROWS: slice_rows}):
        table = measure(small_table(spark, rows, "kind string, key int, size int"))
        assert_same_rows(
            with_positions(table, [desc("key")], ["kind"], col("size")).frame, expected
        )


def test_is_small_depends_on_byte_size_not_row_count(spark):
    narrow_table = measure(
        small_table(spark, [("a",), (None,)] * 10, "text string"),
        longest="max(length(text))",
    )
    wide_table = measure(small_table(spark, [("a" * 5000,)], "text string"))
    assert (narrow_table.n_rows, narrow_table.metrics) == (20, {"longest": 1})
    with settings(spark, {MAX_BROADCAST_BYTES: "4000"}):
        assert narrow_table.is_small and not wide_table.is_small
        with pytest.raises(ValueError, match="too large"):
            wide_table.to_arrow()


def test_collect_at_most_raises_instead_of_truncating(spark):
    assert len(collect_at_most(spark.range(3), 3, "rows")) == 3
    with pytest.raises(ValueError, match="at most 3 rows"):
        collect_at_most(spark.range(4), 3, "rows")


def test_hot_key_is_spread_across_partitions_when_lookup_cannot_be_broadcast(
    spark, at_scale
):
    facts = spark.range(30_000).withColumn(
        "key", when(col("id") >= 29_990, None).otherwise(greatest("id", lit(27_000)))
    )
    lookup = spark.range(29_000).select(
        col("id").alias("key"), (-col("id")).alias("value")
    )
    with settings(
        spark,
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "64"},
    ):
        joined = skew_safe_join(facts, measure(lookup), ["key"], "left")
        assert_same_rows(joined, facts.join(lookup, "key", "left"))
        max_partition_rows = (
            joined.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]
        )
    assert max_partition_rows < 2.5 * 27_000 / min(parallelism(spark), 8)


def test_validated_join_rejects_duplicate_keys_only_where_uniqueness_is_required(spark):
    songs = small_table(
        spark, [("ann", 1), ("ann", 2), ("bo", 3)], "artist string, song int"
    )
    tags = small_table(
        spark, [("ann", "f"), (None, "m"), (None, "d")], "artist string, gender string"
    )
    joined = validated_join(songs, tags, ["artist"], validate="many_to_one")
    assert_same_rows(joined, [("ann", 1, "f"), ("ann", 2, "f"), ("bo", 3, None)])
    with pytest.raises(DataValidationError, match="left.*ann"):
        validated_join(songs, tags, ["artist"])
    with pytest.raises(DataValidationError, match="right.*ann"):
        validated_join(tags, songs, ["artist"], validate="many_to_one")
