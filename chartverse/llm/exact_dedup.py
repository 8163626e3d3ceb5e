"""Exact deduplication against a persistent index of text digests.

The index is a bucketed Parquet table, sorted by digest within each file. Each new batch is aggregated to
one row per digest and merge-joined to it, so neither the index nor the text is ever shuffled. An index with
one file per bucket, as produced by `compacted`, also skips the sort, provided that the session enables
`spark.sql.legacy.bucketedTableScan.outputOrdering`, as `build_session` does.

Each batch scans the index once. The sort-merge anti-join is implemented as an outer join: unmatched digests
are appended, and the same pass maps matched digests to the earlier document they duplicate.
"""

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    length,
    lit,
    min_by,
    regexp_replace,
    sha2,
    struct,
    unhex,
)

from chartverse.llm.documents import WHITESPACE, text_or_empty
from chartverse.llm.groups import skew_join, settle
from chartverse.scratch import store
from chartverse.session import shuffle_partitions
from chartverse.sources.stores import Progress


def text_digest(text: Column) -> Column:
    """Return the 32-byte SHA-256 digest of `text` with all ASCII whitespace removed."""
    return unhex(sha2(regexp_replace(text, f"[{WHITESPACE}]+", ""), 256))


class DigestIndex:
    """A persistent index mapping the `digest` of every text seen so far to its canonical document, `keep_id`.

    The index is stored under `path`, can be reopened from any later session, and supports one writer at
    a time. `n_buckets` applies only at creation and defaults to the session's number of shuffle
    partitions; use `compacted` to make a copy with a different bucket count.
    """

    def __init__(self, spark: SparkSession, path: str, n_buckets: int | None = None):
        self.spark = spark
        self.n_buckets = Progress(spark, path).once(
            "buckets", lambda: n_buckets or shuffle_partitions(spark)
        )
        self.table = f"digest_index_{hashlib.sha256(path.encode()).hexdigest()[:16]}_{self.n_buckets}"
        location = f"{path}/digests".replace("\\", "\\\\").replace("'", "\\'")
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.table} (digest binary, keep_id bigint) USING parquet "
            f"CLUSTERED BY (digest) SORTED BY (digest) INTO {self.n_buckets} BUCKETS LOCATION '{location}'"
        )
        spark.catalog.refreshTable(self.table)

    def __enter__(self) -> "DigestIndex":
        return self

    def __exit__(self, *_) -> None:
        """Drop the index from the session catalog. The table is external, so its files are preserved."""
        self.spark.sql(f"DROP TABLE IF EXISTS {self.table}")

    def entries(self) -> DataFrame:
        """Return all index entries, hinted for a bucketed sort-merge join."""
        return self.spark.table(self.table).hint("merge")

    def unseen(self, df: DataFrame) -> DataFrame:
        """Return the rows whose `digest` is not in the index."""
        return self._in_buckets(df).join(self.entries(), "digest", "left_anti")

    def add(self, docs: DataFrame) -> DataFrame:
        """Append a batch's new digests to the index and return a deduplication decision for every row.

        Texts are compared ignoring ASCII whitespace, so null, empty and blank texts are all equal. Documents
        from earlier batches take precedence. Within a batch, the text with the most code points is kept,
        with ties broken by the smallest `doc_id`.

        Returns `doc_id`, `keep_id`, `group_size` (number of equal texts in this batch), `kept` and `digest`.
        Duplicate rows count toward `group_size` and share one decision. A row with a null `doc_id` cannot be
        indexed: it is kept as its own group, with a null `keep_id`. Entries are immutable, so retrying a batch
        after a failure at any point returns the same decisions and appends only the missing entries. Other
        columns are ignored, and an empty batch returns no rows. Each text is hashed whole, using a few times
        its size in memory.
        """
        text = text_or_empty()
        digests = store(
            docs.select(
                "doc_id", text_digest(text).alias("digest"), length(text).alias("n")
            ),
            "digests",
        )
        with_id = digests.filter(col("doc_id").isNotNull())
        best_id = min_by("doc_id", struct(-col("n"), "doc_id"))
        groups = with_id.groupBy("digest").agg(
            best_id.alias("best_id"), count("*").alias("n_rows")
        )
        merged = store(
            self._in_buckets(groups).join(self.entries(), "digest", "left"), "texts"
        )
        self._append(
            self._in_buckets(
                merged.filter("keep_id IS NULL").select("digest", "best_id")
            )
        )

        resolved = merged.withColumn("keep_id", coalesce("keep_id", "best_id"))
        duplicate_groups = settle(
            resolved.filter((col("n_rows") > 1) | (col("keep_id") != col("best_id")))
        )
        joined = skew_join(with_id, duplicate_groups, "digest", "left")
        keep_id = coalesce("keep_id", "doc_id")
        return joined.unionByName(
            digests.filter(col("doc_id").isNull()), allowMissingColumns=True
        ).select(
            "doc_id",
            keep_id.alias("keep_id"),
            coalesce("n_rows", lit(1)).alias("group_size"),
            keep_id.eqNullSafe(col("doc_id")).alias("kept"),
            "digest",
        )

    def compacted(self, path: str, n_buckets: int | None = None) -> "DigestIndex":
        """Copy the index to `path` with one file per bucket. Use when it has too few buckets or too many files."""
        target = DigestIndex(self.spark, path, n_buckets or self.n_buckets)
        target._append(target.unseen(self.entries()))
        return target

    def _in_buckets(self, df: DataFrame) -> DataFrame:
        return df.repartition(self.n_buckets, "digest")

    def _append(self, entries: DataFrame) -> None:
        entries.write.insertInto(self.table)
