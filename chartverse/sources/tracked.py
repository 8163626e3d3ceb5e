"""An upsert table with row-level change tracking and hash-based incremental sync from a source table.

Each row stores the versions (batch IDs) in which it was `created` and last `changed`, plus the `source_digest`
of the source row it was last synced from. Sync cost scales with the changes: already processed files are
skipped, and rows from the remaining files are compared against the stored digests only. Stored values are
therefore never read, and a local edit is preserved until its source row changes.
"""

import json
import re
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnull, lit, when, xxhash64
from pyspark.sql.types import StructType

from chartverse.operators.sizing import measure
from chartverse.sources import filesystem
from chartverse.sources.stores import UpsertTable, latest_row_resolver

_METADATA_SCHEMA = "source_digest bigint, created bigint, changed bigint"


class TrackedTable:
    """A change-tracked table with unique, non-null `keys`. `notes` adds columns to `schema` that only `update` sets."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        notes: str = "",
    ):
        self.spark = spark
        self.path = path
        self.keys = list(keys)
        self.columns = StructType.fromDDL(schema).names
        storage_schema = ", ".join(filter(None, [schema, notes, _METADATA_SCHEMA]))
        self.store = UpsertTable(
            spark, path, storage_schema, keys, latest_row_resolver(*keys)
        )

    def version(self) -> int:
        """Return the latest version, starting at 0, or -1 if nothing has been written."""
        return max(self.store.batches(), default=-1)

    def read(self, *notes: str) -> DataFrame:
        """Return the current rows, including the requested `notes` columns."""
        return self.store.read().select(*self.columns, *notes)

    def changes_since(self, version: int) -> DataFrame:
        """Return the current rows changed after `version`, with `change_kind` set to `inserted` or `updated`.

        Each row includes the `version` of its last change. Parquet statistics let the scan skip older runs.
        """
        change_kind = (
            when(col("created") > version, "inserted")
            .otherwise("updated")
            .alias("change_kind")
        )
        # Filtering before deduplication is safe because a key's latest row has its highest `changed` version.
        changed_df = self.store.read(only=f"changed > {version:d}")
        return changed_df.select(
            *self.columns, change_kind, col("changed").alias("version")
        )

    def insert(self, df: DataFrame) -> None:
        """Insert rows. Their keys must not already exist in the table."""
        self.store.merge(self._stamped(df), new_keys=True)

    def update(self, df: DataFrame) -> None:
        """Replace existing rows by key. `df` may include `notes` columns."""
        self.store.merge(self._stamped(df.join(self._bookkeeping(), self.keys)))

    def follow(self, source: str, scan: Callable[[list[str]], DataFrame]) -> None:
        """Upsert new and changed rows from `source`, reading its files with `scan`. Deletes are not propagated."""
        manifests = sorted(filesystem.glob(self.spark, f"{self.path}/_followed/*.json"))
        synced = (
            set(json.loads(filesystem.read_text(self.spark, manifests[-1])))
            if manifests
            else set()
        )
        versions = filesystem.file_versions(self.spark, source)
        pending = [
            re.sub(r"[][{}*?\\]", r"\\\g<0>", file)
            for file, version in versions.items()
            if version not in synced
        ]
        if self.version() < 0:
            self.insert(self._digested(scan([source])))
        elif pending:
            self._take_changed(scan(pending))
        if synced != set(versions.values()):
            manifest_path = f"{self.path}/_followed/{len(manifests):09d}.json"
            filesystem.write_text(
                self.spark, manifest_path, json.dumps(list(versions.values()))
            )

    def _take_changed(self, source_df: DataFrame) -> None:
        digests = self._digested(source_df).select(
            *self.keys, col("source_digest").alias("their_digest")
        )
        changed_df = digests.join(self._bookkeeping(), self.keys, "left").filter(
            "NOT source_digest <=> their_digest"
        )
        changed_keys = measure(changed_df.select(*self.keys, "created"))
        if changed_keys.n_rows:
            self.store.merge(
                self._stamped(
                    self._digested(source_df.join(changed_keys.hinted(), self.keys))
                )
            )

    def _bookkeeping(self) -> DataFrame:
        return self.store.read().select(*self.keys, "source_digest", "created")

    def _digested(self, df: DataFrame) -> DataFrame:
        # xxhash64 ignores nulls, so also hash a null indicator for each column.
        return df.withColumn(
            "source_digest", xxhash64(*self.columns, *map(isnull, self.columns))
        )

    def _stamped(self, df: DataFrame) -> DataFrame:
        version = lit(self.version() + 1).cast("bigint")
        missing_cols = {
            f.name: lit(None).cast(f.dataType)
            for f in self.store.schema
            if f.name not in df.columns
        }
        return df.withColumns(missing_cols).withColumns(
            {"created": coalesce("created", version), "changed": version}
        )
