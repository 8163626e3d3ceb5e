"""Test helpers for building input tables and comparing results."""

import math
import re
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from chartverse.definitions import build_query
from chartverse.sources import filesystem
from chartverse.sources.tables import SCHEMAS

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<float>": pa.list_(pa.float32()),
}


def write_tables(folder: Path, **tables: Iterable[tuple]) -> str:
    """Append the given rows to each named input table under `folder` as a new Parquet file."""
    for name, rows in tables.items():
        schema = pa.schema(
            (column, _ARROW_TYPES[dtype])
            for column, dtype in map(str.split, SCHEMAS[name].split(","))
        )
        table_dir = folder / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        table = pa.Table.from_pylist(
            [dict(zip(schema.names, row, strict=True)) for row in rows], schema
        )
        pq.write_table(
            table, table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
        )
    return str(folder)


def table_rows(data_dir: str, table_name: str) -> list[tuple]:
    """Read the rows of an input table without Spark."""
    return [
        tuple(row.values())
        for row in pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()
    ]


def token_rows(
    tokens_by_song: Mapping[str, Iterable[str | None]], decade: int = 1990
) -> list[tuple]:
    """Build `song_tokens` rows from each song's tokens."""
    return [
        (song_id, decade, decade + 1, "f", "ann", song_id, position, token)
        for song_id, tokens in tokens_by_song.items()
        for position, token in enumerate(tokens)
    ]


def reference_sql_result(job_name: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    """Run a job's reference SQL in DuckDB and return the column names and rows."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
            )
        result = connection.execute(build_query(job_name))
        return [column[0] for column in result.description], result.fetchall()


def reference_sql_rows(job_name: str, data_dir: str) -> list[tuple]:
    return reference_sql_result(job_name, data_dir)[1]


def _sort_key(value):
    if isinstance(value, (list, tuple)):
        return 1, [_sort_key(item) for item in value]
    return (
        (0, 0)
        if value is None
        else (1, round(value, 6) if isinstance(value, float) else value)
    )


def _is_close(actual, expected) -> bool:
    if isinstance(actual, (list, tuple)) and isinstance(expected, (list, tuple)):
        return len(actual) == len(expected) and all(map(_is_close, actual, expected))
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    return actual == expected


def assert_same_rows(
    actual: DataFrame | Iterable[tuple], expected: DataFrame | Iterable[tuple]
) -> None:
    """Assert that rows match in any order, including duplicates. Floats are compared with a tolerance."""
    actual_rows, expected_rows = (
        sorted(
            map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
            key=_sort_key,
        )
        for rows in (actual, expected)
    )
    mismatch = next(
        ((a, b) for a, b in zip(actual_rows, expected_rows) if not _is_close(a, b)),
        None,
    )
    assert mismatch is None, f"first difference (actual, expected): {mismatch}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Override the Spark session config for the duration of a `with` block."""
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


@contextmanager
def executed_plans(spark: SparkSession) -> Iterator[list[str]]:
    """Yield a list populated on exit with the physical plan of every query run in the block, including checkpoints."""
    status_store = spark._jsparkSession.sharedState().statusStore()
    plans = []

    def get_latest_execution_id() -> int:
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        count = status_store.executionsCount()
        return (
            status_store.executionsList(count - 1, 1).head().executionId()
            if count
            else -1
        )

    baseline_id = get_latest_execution_id()
    yield plans
    executions = (
        status_store.execution(exec_id)
        for exec_id in range(baseline_id + 1, get_latest_execution_id() + 1)
    )
    plans += [
        execution.get().physicalPlanDescription()
        for execution in executions
        if execution.isDefined()
    ]


def plan_operators(plan: str) -> list[str]:
    """Return the operator names in a formatted plan's tree. For adaptive plans, use the initial plan."""
    tree = plan.split("\n\n")[0].split("== Initial Plan ==")[-1]
    return re.findall(r"^[ :+*-]*(\w+).* \(\d+\)", tree, re.MULTILINE)


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def stopped_before(path_part: str) -> Iterator[None]:
    """Inject a crash just before writing a marker whose path contains `path_part`, and assert the block raises."""
    write_text = filesystem.write_text

    def write_or_crash(spark: SparkSession, path: str, text: str) -> None:
        if path_part in path:
            raise SimulatedCrash("stopped by the test")
        write_text(spark, path, text)

    # Streaming queries wrap the exception in their own type, so match on the message.
    expect_crash = pytest.raises(Exception, match="stopped by the test")
    with mock.patch.object(filesystem, "write_text", write_or_crash), expect_crash:
        yield


def data_files(folder: Path) -> set[Path]:
    """Return the part files under `folder`. Spark generates unique file names, so a rewrite changes the set."""
    return set(folder.rglob("part-*"))
