"""Shared storage for intermediate results, so that they survive executor loss."""

import atexit
import shutil
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from chartverse.session import is_local

CHECKPOINT_DIR = "spark.checkpoint.dir"

# Readers load a whole row group into memory, and by default Parquet checks row group size only every 100 rows.
_LARGE_ROW_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": str(2**23),
    "parquet.page.size.row.check.min": "1",
}


def shared_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint directory.

    It may be unset only in local mode, where every task can access the driver's file system.
    In that case, a temporary directory is created and then deleted on exit.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if not is_local(spark):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR} to a folder that every executor can reach."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="chartverse-")
        atexit.register(shutil.rmtree, checkpoint_dir, ignore_errors=True)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_folder(spark: SparkSession, label: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{shared_folder(spark)}/{label}-{uuid.uuid4().hex}"


def materialize(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint `frame` to shared storage, truncating its lineage."""
    shared_folder(frame.sparkSession)
    return frame.checkpoint()


def store(frame: DataFrame, label: str = "table", **options: str) -> DataFrame:
    """Materialize `frame` as Parquet, which is smaller than a checkpoint for large tables and allows column pruning."""
    path = new_folder(frame.sparkSession, label)
    frame.write.options(**options).parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def store_large_rows(frame: DataFrame, label: str = "table") -> DataFrame:
    """Call `store` with Parquet options tuned for megabyte-sized rows."""
    return store(frame, label, **_LARGE_ROW_OPTIONS)
