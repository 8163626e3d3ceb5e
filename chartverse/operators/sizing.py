"""DataFrame size estimates and checks that guard every broadcast and collect."""

from collections.abc import Callable
from dataclasses import dataclass, field, replace
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast

from chartverse.scratch import materialize
from chartverse.session import max_broadcast_bytes

# A broadcast uses several times the table's size in driver memory, and holds it until garbage collection.
_MAX_CONCURRENT_BROADCASTS = 32


@dataclass(frozen=True)
class Sized:
    """A materialized DataFrame with its row count and estimated in-memory size."""

    frame: DataFrame
    n_rows: int
    n_bytes: int
    metrics: dict[str, Any] = field(default_factory=dict)

    @property
    def is_small(self) -> bool:
        """Whether the DataFrame fits within the broadcast limit."""
        return self.n_bytes <= max_broadcast_bytes(self.frame.sparkSession)

    def hinted(self) -> DataFrame:
        """Return the DataFrame with a broadcast hint if it is small, or unchanged for a shuffle join otherwise."""
        return broadcast(self.frame) if self.is_small else self.frame

    def among_many(self) -> DataFrame:
        """Hint a broadcast or merge join using a share of the broadcast limit, for jobs joining many growing tables."""
        can_broadcast = (
            self.n_bytes * _MAX_CONCURRENT_BROADCASTS
            <= max_broadcast_bytes(self.frame.sparkSession)
        )
        return self.frame.hint("broadcast" if can_broadcast else "merge")

    def reshaped(self, frame: DataFrame) -> "Sized":
        """Carry the size estimate over to a derived `frame` that adds no rows and at most a few numeric columns."""
        n_added_cols = max(0, len(frame.columns) - len(self.frame.columns))
        return replace(
            self, frame=frame, n_bytes=self.n_bytes + 8 * n_added_cols * self.n_rows
        )

    def select(self, *columns: str) -> "Sized":
        """Select columns, optionally aliased as `old AS new`."""
        return self.reshaped(self.frame.selectExpr(*columns))

    def to_arrow(self) -> pa.Table:
        """Collect the DataFrame as an Arrow table for broadcasting. Raise `ValueError` if it is too large."""
        if not self.is_small:
            raise ValueError(
                f"A table of {self.n_bytes} bytes is too large to broadcast."
            )
        return self.frame.toArrow()


def _value_bytes(name: str, dtype: str) -> str:
    if dtype in ("string", "binary"):
        return f"16L + coalesce(octet_length(`{name}`), 0)"
    return (
        f"24L + 8L * coalesce(array_size(`{name}`), 0)"
        if dtype.startswith("array")
        else "8L"
    )


def _build_aggregates(frame: DataFrame, metrics: dict[str, str]) -> list[Column]:
    row_bytes = " + ".join(_value_bytes(*column) for column in frame.dtypes)
    aggregates = {
        "n_rows": "count(*)",
        "n_bytes": f"coalesce(sum(8L + {row_bytes}), 0)",
        **metrics,
    }
    return [F.expr(f"{expr} AS {name}") for name, expr in aggregates.items()]


def _to_sized(frame: DataFrame, stats: dict[str, Any]) -> Sized:
    return Sized(frame, stats.pop("n_rows"), stats.pop("n_bytes"), stats)


def measure(
    frame: DataFrame,
    keep: Callable[[DataFrame], DataFrame] = materialize,
    **metrics: str,
) -> Sized:
    """Materialize a DataFrame of scalars and numeric arrays using `keep`, measuring its size in the same pass.

    `metrics` are additional SQL aggregate expressions to evaluate during that pass.
    """
    observation = Observation()
    materialized = keep(frame.observe(observation, *_build_aggregates(frame, metrics)))
    return _to_sized(materialized, dict(observation.get))


def measure_stored(frame: DataFrame, **metrics: str) -> Sized:
    """Like `measure`, but for a DataFrame that is already stored and needs no copy."""
    return _to_sized(
        frame, frame.agg(*_build_aggregates(frame, metrics)).collect()[0].asDict()
    )


def collect_at_most(frame: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect an inherently small DataFrame. Raise `ValueError` rather than truncate if it exceeds `limit` rows."""
    rows = frame.take(limit + 1)
    if len(rows) > limit:
        raise ValueError(f"Expected at most {limit} {description}.")
    return rows
