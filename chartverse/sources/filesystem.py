"""Helpers for marker files and small state files on any Hadoop file system configured in Spark."""

import hashlib

from pyspark.sql import SparkSession


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match the glob `pattern`."""
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()]


def depth(spark: SparkSession, path: str) -> int:
    """Return the number of components in the absolute form of `path`."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).depth()


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified form of `path`, including its scheme."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def file_versions(spark: SparkSession, *paths: str) -> dict[str, int]:
    """Map each data file under `paths` to a hash of its path, size and modification time, without opening it."""
    files_df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(list(paths))
    )
    return dict(
        files_df.selectExpr(
            "path", "xxhash64(path, length, modificationTime)"
        ).collect()
    )


def fingerprint(spark: SparkSession, *paths: str) -> str:
    """Return a short hash that changes whenever a data file under `paths` is added, removed or rewritten."""
    return hashlib.sha256(
        repr(sorted(file_versions(spark, *paths).values())).encode()
    ).hexdigest()[:16]


def stored_bytes(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a directory."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small UTF-8 file by writing a temporary file and renaming it."""
    fs, temp_path = _resolve_hadoop_path(spark, f"{path}.draft")
    stream = fs.create(temp_path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if not fs.rename(temp_path, _resolve_hadoop_path(spark, path)[1]):
        raise OSError(f"Could not create {path}")
