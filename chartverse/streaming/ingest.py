"""Checkpointed, incremental ingestion of an input table's new files."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from chartverse.sources.tables import stream_table

FILES_PER_BATCH = 10_000


def ingest_incremental(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    out_dir: str,
    process_batch: Callable[[DataFrame, int], None],
    files_per_batch: int = FILES_PER_BATCH,
) -> None:
    """Run `process_batch` over all unprocessed files of `table_name` and block until done.

    After a failure, the last micro-batch is replayed with the same rows and batch ID.
    """
    writer = stream_table(
        spark, data_dir, table_name, files_per_batch
    ).writeStream.foreachBatch(process_batch)
    writer.option("checkpointLocation", f"{out_dir}/_checkpoint").trigger(
        availableNow=True
    ).start().awaitTermination()
