"""Crash-safe tables with atomic, idempotent batch appends and upserts.

Each batch is written to its own `batch=<n>` directory and becomes visible only once its commit marker exists.
Readers never see a partial batch, retrying an uncommitted batch overwrites its partial output, and retrying a
committed batch is a no-op. Each table supports only one writer at a time.
"""

import json
import re
import uuid
from collections.abc import Callable, Sequence
from functools import reduce
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count, desc, lit
from pyspark.sql.types import StructType

from chartverse.operators.ordering import first_per_group
from chartverse.operators.sizing import measure
from chartverse.sources import filesystem
from chartverse.sources.csv_tables import scan_written_csv, write_by_date
from chartverse.sources.tables import small_table

_COMMIT_MARKER = "_COMMITTED"
_MAX_RUN_FOLDERS = 8

Resolver = Callable[[DataFrame], DataFrame]


def _numbers(spark: SparkSession, pattern: str) -> list[int]:
    """Return the integer after the last `=` in each path matching `pattern`, in ascending order."""
    return sorted(
        int(re.findall(r"=(\d+)", path)[-1]) for path in filesystem.glob(spark, pattern)
    )


class _BatchedTable:
    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema)

    def batches(self) -> list[int]:
        """Return the committed batch IDs, oldest first."""
        return _numbers(self.spark, f"{self.path}/batch=*/{_COMMIT_MARKER}")

    def _folder(self, batch_id: int) -> str:
        return f"{self.path}/batch={batch_id}"

    def _to_write(self, batch_id: int | None) -> int | None:
        """Return the batch ID to write, defaulting to the next one, or None if `batch_id` is already committed."""
        if batch_id is None:
            return max(self.batches(), default=-1) + 1
        return (
            None
            if filesystem.exists(
                self.spark, f"{self._folder(batch_id)}/{_COMMIT_MARKER}"
            )
            else batch_id
        )

    def _commit(self, batch_id: int, metadata: str = "") -> None:
        filesystem.write_text(
            self.spark, f"{self._folder(batch_id)}/{_COMMIT_MARKER}", metadata
        )

    def _scan(self, paths: list[str]) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(*paths)

    def _rows(self, paths: list[str]) -> DataFrame:
        if not paths:
            return small_table(self.spark, [], self.schema)
        return self._scan(paths).select(*self.schema.names)


class AppendTable(_BatchedTable):
    """An append-only Parquet table."""

    def append(self, df: DataFrame, batch_id: int | None = None) -> None:
        """Append `df` as batch `batch_id`, which defaults to the next batch."""
        batch_id = self._to_write(batch_id)
        if batch_id is not None:
            self._write(df.select(*self.schema.names), self._folder(batch_id))
            self._commit(batch_id)

    def read(self) -> DataFrame:
        """Read all committed batches."""
        return self._rows([self._folder(batch_id) for batch_id in self.batches()])

    def _write(self, df: DataFrame, batch_dir: str) -> None:
        df.write.parquet(batch_dir, mode="overwrite")


class DatedCsvTable(AppendTable):
    """An append-only CSV table of chart rows, partitioned by chart date."""

    def _write(self, df: DataFrame, batch_dir: str) -> None:
        write_by_date(df, batch_dir)

    def _scan(self, paths: list[str]) -> DataFrame:
        return scan_written_csv(self.spark, paths, self.schema, basePath=self.path)


def latest_row_resolver(*key_columns: str) -> Resolver:
    """Return an `UpsertTable` resolver that keeps the latest row for each key."""
    return lambda df: first_per_group(df, key_columns, [desc("run")])


class UpsertTable(_BatchedTable):
    """A merge-on-read Parquet table whose upsert cost scales with the batch size rather than the table size.

    Each batch is written as a separate *run*, as in an LSM tree. `resolve` derives the current rows from several
    runs, identified by the `run` column, which is higher for newer runs. It must handle each value of the
    non-null `keys` columns independently. Runs are compacted only when the newer ones reach half the size of
    the preceding run, which keeps the run count low and write amplification logarithmic.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        resolve: Resolver,
    ):
        super().__init__(spark, path, schema)
        self.keys = list(keys)
        self.resolve = resolve

    def read(self, only: str = "true") -> DataFrame:
        """Read the current rows. The SQL predicate `only` filters each run before the runs are resolved."""
        return self._folded(list(self._runs()), only)

    def known_keys(self) -> DataFrame:
        """Return all keys in the table, possibly with duplicates. This is cheap because it skips `resolve`."""
        return self._rows(self._folders(*self._runs())).select(*self.keys)

    def merge(
        self, updates_df: DataFrame, batch_id: int | None = None, new_keys: bool = False
    ) -> None:
        """Upsert `updates_df` as batch `batch_id`, which defaults to the next batch.

        `updates_df` must be valid as a standalone table, as it may be read without `resolve`. Set `new_keys` if
        the batch is known to be insert-only, so that its directory can be added directly to the oldest run.
        """
        batch_id = self._to_write(batch_id)
        if batch_id is None:
            return
        runs = self._runs()
        pending_runs = self._write(updates_df, f"batch={batch_id}/incoming")
        base_run = next(iter(runs), "")
        if new_keys and pending_runs and 0 < len(base_run.split()) < _MAX_RUN_FOLDERS:
            extended_base = {
                " ".join([base_run, *pending_runs]): runs.pop(base_run)
                + sum(pending_runs.values())
            }
            runs, pending_runs = extended_base | runs, {}
        while runs and runs[next(reversed(runs))] <= 2 * sum(pending_runs.values()):
            pending_runs = dict([runs.popitem()]) | pending_runs
        if len(pending_runs) > 1:
            pending_runs = self._write(
                self._folded(list(pending_runs)), f"batch={batch_id}/folded"
            )
        self._commit(batch_id, json.dumps(runs | pending_runs))

    def superseded_folders(self) -> list[str]:
        """Return the run directories superseded by compaction. They are no longer read and can be expired."""
        active_suffixes = tuple(
            f"/{name}" for run in self._runs() for name in run.split()
        )
        batch_paths = (
            filesystem.glob(self.spark, f"{self._folder(n)}/{{incoming,folded}}")
            for n in self.batches()
        )
        return [
            run_dir
            for run_dirs in batch_paths
            for run_dir in run_dirs
            if not run_dir.endswith(active_suffixes)
        ]

    def _runs(self) -> dict[str, int]:
        """Read each active run's directories and row count from the latest commit marker, oldest run first."""
        markers = [
            f"{self._folder(batch_id)}/{_COMMIT_MARKER}" for batch_id in self.batches()
        ]
        return (
            json.loads(filesystem.read_text(self.spark, markers[-1])) if markers else {}
        )

    def _folders(self, *runs: str) -> list[str]:
        return [f"{self.path}/{name}" for run in runs for name in run.split()]

    def _write(self, df: DataFrame, run: str) -> dict[str, int]:
        observation = Observation()
        observed_df = df.select(*self.schema.names).observe(
            observation, count("*").alias("n_rows")
        )
        observed_df.write.parquet(f"{self.path}/{run}", mode="overwrite")
        return {run: observation.get["n_rows"]} if observation.get["n_rows"] else {}

    def _folded(self, runs: list[str], only: str = "true") -> DataFrame:
        if len(runs) < 2:
            return self._rows(self._folders(*runs)).filter(only)
        base_df, *deltas = (
            self._rows(self._folders(run)).withColumn("run", lit(n))
            for n, run in enumerate(runs)
        )
        base_df, deltas = base_df.filter(only), reduce(DataFrame.union, deltas).filter(
            only
        )
        delta_keys = measure(deltas.select(*self.keys).distinct())
        if not delta_keys.is_small:
            return self.resolve(base_df.union(deltas)).select(*self.schema.names)
        # The base (oldest) run is the largest, so avoid shuffling its rows whose keys appear in no newer run.
        changed_df, unchanged_df = (
            base_df.join(delta_keys.hinted(), self.keys, how)
            for how in ("left_semi", "left_anti")
        )
        result_dfs = (self.resolve(changed_df.unionByName(deltas)), unchanged_df)
        return DataFrame.union(*(df.select(*self.schema.names) for df in result_dfs))


class Progress:
    """Tracks a job's completed steps and their results, so that a restarted job can skip them."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def once(self, step: str, action: Callable[[], Any]) -> Any:
        """Run `action` and save its result as JSON, or return the saved result if the step already completed."""
        result_path = f"{self.path}/{step}.json"
        if filesystem.exists(self.spark, result_path):
            return json.loads(filesystem.read_text(self.spark, result_path))
        result = action()
        filesystem.write_text(self.spark, result_path, json.dumps(result))
        return result

    def last(self, prefix: str) -> Any:
        """Return the result of the lexicographically last completed step starting with `prefix`, or None."""
        result_paths = filesystem.glob(self.spark, f"{self.path}/{prefix}*.json")
        return (
            json.loads(filesystem.read_text(self.spark, max(result_paths)))
            if result_paths
            else None
        )

    def table(self, step: str, build: Callable[[], DataFrame]) -> DataFrame:
        """Return a step's Parquet table, building it only once. Each attempt writes to a unique directory."""

        def write_output() -> str:
            attempt_dir = f"{step}-{uuid.uuid4().hex[:8]}"
            build().write.parquet(f"{self.path}/{attempt_dir}")
            return attempt_dir

        return self.spark.read.parquet(f"{self.path}/{self.once(step, write_output)}")

    def has_settings(self) -> bool:
        """Return whether `require_same` has saved the job's settings."""
        return filesystem.exists(self.spark, f"{self.path}/settings.json")

    def settings(self) -> dict[str, Any]:
        """Return the settings saved by `require_same`."""
        return json.loads(
            filesystem.read_text(self.spark, f"{self.path}/settings.json")
        )

    def require_same(self, **settings: Any) -> None:
        """Save the job's inputs and parameters, or raise `ValueError` if they differ from those already saved."""
        requested = json.loads(json.dumps(settings))
        saved = self.once("settings", lambda: requested)
        mismatches = {
            name: saved.get(name)
            for name in saved | requested
            if saved.get(name) != requested.get(name)
        }
        if mismatches:
            raise ValueError(
                f"{self.path} was begun with {mismatches}. Use those settings or another output folder."
            )
