"""Spark session setup and configuration accessors."""

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

MAX_BROADCAST_BYTES = "spark.chartverse.maxBroadcastBytes"
MIN_SLICE_ROWS = "spark.chartverse.minSliceRows"


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. If `master` is omitted, the one passed to spark-submit is used."""
    builder = SparkSession.builder.appName("chartverse").config(
        map={
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.session.timeZone": "UTC",
            "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
            # Jobs run many short queries, so planning and codegen overhead matters.
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.sql.codegen.cache.maxEntries": "1000",
            **(settings or {}),
        }
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    _apply_defaults(spark)
    return spark


def _apply_defaults(spark: SparkSession) -> None:
    """Apply defaults tuned for text processing, without overriding existing settings.

    Text compresses well and is CPU-intensive per stored byte, so scans and shuffles need smaller
    partitions than usual to keep every core busy. Large inputs are not affected.
    """
    defaults = {
        "spark.sql.files.openCostInBytes": "128k",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
        # Let sort-merge joins reuse the sort order of bucketed tables.
        "spark.sql.legacy.bucketedTableScan.outputOrdering": "true",
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            max(32, 2 * parallelism(spark))
        ),
    }
    if is_local(spark):
        defaults["spark.sql.shuffle.partitions"] = str(2 * parallelism(spark))
    for key, value in defaults.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def parallelism(spark: SparkSession) -> int:
    """Return the number of concurrent tasks: `spark.default.parallelism` if set, otherwise the current core count."""
    return spark.sparkContext.defaultParallelism


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def max_broadcast_bytes(spark: SparkSession) -> int:
    """Return the broadcast threshold in bytes, which applies to a table's measured size."""
    return int(spark.conf.get(MAX_BROADCAST_BYTES, str(256 * 2**20)))


def min_rows_per_partition(spark: SparkSession) -> int:
    """Return the minimum number of rows per partition when assigning global row numbers."""
    return int(spark.conf.get(MIN_SLICE_ROWS, "100000"))


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
