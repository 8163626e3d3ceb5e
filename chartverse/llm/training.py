"""What the classifiers share: a bounded sample of labelled documents, sparse rows of features, and storage."""

import io
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc, octet_length, struct, xxhash64

from chartverse.functions.seeded import DEFAULT_SEED, seeded_uniform
from chartverse.llm.characters import count_values
from chartverse.llm.documents import text_or_empty
from chartverse.scratch import materialize
from chartverse.sources.stores import Progress
from chartverse.sources.tables import small_table

Model = TypeVar("Model")


@dataclass(frozen=True)
class SampleBound:
    """The most that a classifier is fitted on: `max_rows` distinct whole texts with `max_bytes` in all.

    A text that alone would take over a quarter of `max_bytes` is scored like any other, but not learned from.
    """

    max_rows: int = 20_000
    max_bytes: int = 24 * 2**20
    seed: int = DEFAULT_SEED


@dataclass(frozen=True)
class Sample:
    """Labelled examples in a seeded order. `weights` restore the class shares of all labelled texts."""

    inputs: dict[str, pa.Array]
    labels: list
    weights: np.ndarray


def draw_balanced_sample(
    docs: DataFrame,
    label: str,
    bound: SampleBound,
    labels: DataFrame | None = None,
    extra: Sequence[Column] = (),
) -> Sample:
    """Fetch the `text` and the `extra` columns of a sample with about as many texts of each class.

    `label` is a column of `labels`, joined on `doc_id`, or else of `docs`. Null labels are ignored. Equal
    texts count once for each label that they have, so no group of copies can fill the sample. If there are more
    classes than the sample may have rows, it is drawn from the largest.
    """
    key = xxhash64(text_or_empty()).alias("key")
    index = docs.select(
        key,
        octet_length(text_or_empty()).alias("n_bytes"),
        label if labels is None else "doc_id",
    )
    if labels is not None:
        index = index.join(labels.select("doc_id", label).distinct(), "doc_id")
    index = materialize(
        index.select("key", "n_bytes", col(label).alias("label"))
        .dropna(subset="label")
        .distinct()
    )
    sizes = index.groupBy("label").count()
    counts = dict(sizes.orderBy(desc("count"), "label").take(bound.max_rows))
    sized = index.join(
        broadcast(small_table(docs.sparkSession, list(counts.items()), sizes.schema)),
        "label",
    )
    chosen = _select_round_robin(sized, counts, bound) if counts else []

    rows = docs.select(
        key, struct(text_or_empty().alias("text"), *extra).alias("inputs")
    )
    inputs = _collect_inputs(rows, [row.key for row in chosen])
    # Arrow would keep the memory of the copies that fetching made.
    pa.default_memory_pool().release_unused()

    classes = [row.label for row in chosen]
    drawn = Counter(classes)
    scale = len(chosen) / max(sum(counts.values()), 1)
    return Sample(
        inputs,
        classes,
        np.array([scale * counts[value] / drawn[value] for value in classes]),
    )


def _collect_inputs(rows: DataFrame, keys: list[int]) -> dict[str, pa.Array]:
    """The fields of `inputs` on one row for each of the `keys`, in their order."""
    wanted = broadcast(
        small_table(rows.sparkSession, [(key,) for key in keys], "key bigint")
    )
    fetched = (
        rows.join(wanted, "key", "left_semi")
        .groupBy("key")
        .agg(F.min("inputs").alias("inputs"))
    )
    table = fetched.select("key", "inputs.*").toArrow().combine_chunks()
    table = table.take(pc.index_in(pa.array(keys, pa.int64()), table["key"]))
    return {name: table[name].combine_chunks() for name in table.column_names[1:]}


def _select_round_robin(
    index: DataFrame, counts: dict, bound: SampleBound
) -> list[Row]:
    """Take random texts from the classes in turn, until a class runs out or the bound is reached."""
    rows_left, per_class = bound.max_rows, 0.0
    for n_done, count in enumerate(sorted(counts.values())):
        per_class = rows_left / (len(counts) - n_done)
        rows_left -= min(count, per_class)

    turn = seeded_uniform(bound.seed, "sample", "key") * col("count")
    chosen, bytes_left = [], bound.max_bytes
    for row in (
        index.filter(turn < per_class)
        .orderBy(turn, "key", "label")
        .take(bound.max_rows)
    ):
        if row.n_bytes <= min(bytes_left, bound.max_bytes / 4):
            chosen.append(row)
            bytes_left -= row.n_bytes
    return chosen


def load_or_fit_model(
    spark: SparkSession,
    folder: str,
    kind: type[Model],
    fit: Callable[[], Model],
    **settings,
) -> Model:
    """The model of a `kind` in `folder`. Only if there is none yet is one made by `fit` and stored there.

    A model is a dataclass of arrays and plain values, and is stored as one Parquet row per field. One that was
    fitted with other `settings` is refused.
    """
    Progress(spark, f"{folder}/_{kind.__name__}").require_same(**settings)

    def as_table() -> DataFrame:
        rows = []
        for name, value in vars(fit()).items():
            np.save(content := io.BytesIO(), value, allow_pickle=False)
            rows.append((name, isinstance(value, np.ndarray), content.getvalue()))
        return small_table(spark, rows, "name string, is_array boolean, content binary")

    fields = {}
    for name, is_array, content in (
        Progress(spark, folder).table(kind.__name__, as_table).collect()
    ):
        value = np.load(io.BytesIO(content))
        fields[name] = value if is_array else value.tolist()
    return kind(**fields)


def iter_minibatches(
    rows: np.ndarray, size: int, n_steps: int, seed: int
) -> Iterator[np.ndarray]:
    """Batches from whole shuffled passes over `rows`, until at least `n_steps` have been given."""
    generator = np.random.default_rng(seed)
    per_pass = -(-len(rows) // size)
    for _ in range(0, n_steps if per_pass else 0, max(per_pass, 1)):
        yield from np.array_split(generator.permutation(rows), per_pass)


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """The logistic function, without overflow."""
    return np.exp(-np.logaddexp(0.0, -logits))


@dataclass(frozen=True)
class SparseRows:
    """A matrix whose row i has `values` in distinct `columns`, both from `offsets[i]` to `offsets[i + 1]`."""

    offsets: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    @staticmethod
    def counting(
        rows: np.ndarray, columns: np.ndarray, n_rows: int, column_bits: int
    ) -> "SparseRows":
        """How often each pair of a row and a column occurs."""
        kind = np.uint32 if n_rows << column_bits < 2**32 else np.uint64
        cells, counts = count_values(
            (
                rows.astype(kind, copy=False) << column_bits | columns.astype(kind)
            ).ravel()
        )
        offsets = np.searchsorted(
            cells, np.arange(n_rows + 1, dtype=kind) << column_bits
        )
        return SparseRows(
            offsets,
            (cells & (2**column_bits - 1)).astype(np.int32),
            counts.astype(np.float32),
        )

    def __iter__(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for start, end in zip(self.offsets[:-1].tolist(), self.offsets[1:].tolist()):
            yield self.columns[start:end], self.values[start:end]


def densify(
    rows: Iterable[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    """The columns that any of a few sparse rows uses, and the rows as a dense matrix over those columns."""
    columns, values = zip(*rows)
    used, _ = count_values(np.concatenate(columns))
    place_of = np.empty(used[-1] + 1, np.int32)
    place_of[used] = np.arange(len(used))
    matrix = np.zeros((len(columns), len(used)), np.float32)
    for row, own, own_values in zip(matrix, columns, values):
        row[place_of.take(own)] = own_values
    return used, matrix
