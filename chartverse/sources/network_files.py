"""Load a pretrained LSTM from a directory of CSV tables.

Each table is a file `<name>.csv` or a directory `<name>`. `vocabulary` has a `token` column and a zero-based
`token_id` column. A matrix table has a `row` column and one column per matrix column, both indexed from 0. The
matrices are `embedding`; `input_1`, `recurrent_1` and `bias_1`, with `_2` equivalents for an optional second layer;
and `output` and `output_bias`. A bias is a single row. A layer's columns form four equal blocks: input gate, forget
gate, candidate cell state and output gate.
"""

import itertools
import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    bool_and,
    broadcast,
    coalesce,
    col,
    count,
    count_distinct,
    forall,
    inline,
    lit,
    regexp_extract,
    size,
    sort_array,
    transform,
    when,
)

from chartverse.operators.joins import require_empty
from chartverse.operators.lstm import Network
from chartverse.operators.sizing import Sized, measure
from chartverse.scratch import store
from chartverse.session import run_concurrently
from chartverse.sources.csv_tables import scan_csv, scan_matrix_csv
from chartverse.sources.tables import SchemaMismatch, small_table

_SHARED = ["embedding", "output", "output_bias"]
_PER_LAYER = ["input", "recurrent", "bias"]
# Matrix names, in the same order as `Network.shapes`.
_MATRICES = [*_SHARED, *(f"{name}_{layer}" for layer in (1, 2) for name in _PER_LAYER)]


@dataclass(frozen=True)
class NetworkFiles:
    """A loaded `network`, its `vocabulary`, and its flat parameter vector as (`position`, `value`) rows in `weights`."""

    network: Network
    vocabulary: Sized
    weights: DataFrame


def _read_vocabulary(spark: SparkSession, model_dir: str) -> Sized:
    vocabulary = measure(
        scan_csv(
            spark, f"{model_dir}/vocabulary{{,.csv}}", "token string, token_id int"
        )
    )
    valid_ids = when(col("token_id").between(0, vocabulary.n_rows - 1), col("token_id"))
    if set(
        vocabulary.frame.agg(count_distinct("token"), count_distinct(valid_ids)).first()
    ) != {vocabulary.n_rows}:
        raise SchemaMismatch(
            f"The vocabulary in {model_dir} must number distinct tokens from 0 without gaps."
        )
    return vocabulary


def _read_matrix_rows(spark: SparkSession, model_dir: str) -> DataFrame:
    rows_df = scan_matrix_csv(
        spark, f"{model_dir}/{{{','.join(_MATRICES)}}}{{,.csv}}", "row"
    )
    matrix_name = regexp_extract(
        "file_path", rf".*/({'|'.join(_MATRICES)})(?:\.csv)?(?:/|\z)", 1
    )
    rows_df = rows_df.withColumns(
        {"matrix": matrix_name, "row": col("label").try_cast("int")}
    )
    rows_df = store(rows_df.drop("label", "record"), "weights")
    is_finite = forall(
        "values", lambda value: coalesce(F.abs(value) < math.inf, lit(False))
    )
    invalid_df = rows_df.filter(
        col("problem").isNotNull() | col("row").isNull() | ~is_finite
    )
    require_empty(
        invalid_df.select("file_path", "row", "problem"),
        "Every row needs a number and finite weights",
    )
    return rows_df


def _infer_shapes(rows_df: DataFrame) -> dict[str, tuple[int, int]]:
    """Return the shape of each non-empty matrix, validating that every cell appears exactly once."""
    width, shapes = size("columns"), {}
    has_contiguous_columns = sort_array("columns") == transform(
        "columns", lambda _, index: index.cast("bigint")
    )
    is_complete = (
        (count_distinct("row") == count("*"))
        & (F.min("row") == 0)
        & (F.max("row") + 1 == count("*"))
    )
    is_complete &= bool_and(has_contiguous_columns) & (F.min(width) == F.max(width))
    for name, is_valid, *shape in (
        rows_df.groupBy("matrix").agg(is_complete, count("*"), F.max(width)).collect()
    ):
        if not is_valid:
            raise SchemaMismatch(f"The matrix {name} lacks or repeats rows or columns.")
        shapes |= {name: tuple(shape)} if math.prod(shape) else {}
    return shapes


def _infer_network(shapes: dict[str, tuple[int, int]], n_tokens: int) -> Network:
    sizes = (shapes.get(name, (1,))[0] for name in ("input_1", "recurrent_1"))
    network = Network(
        n_tokens, 2 if any(name.endswith("_2") for name in shapes) else 1, *sizes
    )
    errors = []
    for name, tensor_shape in zip(_MATRICES, network.shapes()):
        n_rows = tensor_shape[-2] if tensor_shape[1:] else 1
        expected_shape = (
            (n_rows, math.prod(tensor_shape) // n_rows)
            if math.prod(tensor_shape)
            else None
        )
        if shapes.get(name) != expected_shape:
            errors.append(
                f"{name} should be {expected_shape} but is {shapes.get(name, 'missing')}"
            )
    if errors:
        raise SchemaMismatch(f"With {n_tokens} tokens, {'; '.join(errors)}")
    return network


def scan_network(spark: SparkSession, model_dir: str) -> NetworkFiles:
    """Load a network, inferring its dimensions and layer count. Fail if the files are inconsistent."""
    vocabulary, rows_df = run_concurrently(
        spark,
        lambda: _read_vocabulary(spark, model_dir),
        lambda: _read_matrix_rows(spark, model_dir),
    )
    shapes = _infer_shapes(rows_df)
    network = _infer_network(shapes, vocabulary.n_rows)
    offsets = itertools.accumulate(map(math.prod, network.shapes()), initial=0)
    layout = [
        (name, offset, *shapes[name])
        for name, offset in zip(_MATRICES, offsets)
        if name in shapes
    ]
    layout = small_table(
        spark, layout, "matrix string, start bigint, n_rows bigint, width bigint"
    )
    cells_df = rows_df.select(
        "matrix",
        "row",
        inline(arrays_zip("columns", "values")).alias("column", "value"),
    )

    # `Network` stores each block as a separate matrix, with the candidate block last and the gate weights halved.
    row = col("row")
    column = col("column")
    is_layer = ~col("matrix").isin(_SHARED)
    block = lit([0, 1, 3, 2])[(column / network.units).cast("int")]
    layer_offset = (
        block * col("n_rows") + row
    ) * network.units + column % network.units
    position = col("start") + when(is_layer, layer_offset).otherwise(
        row * col("width") + column
    )
    value = (
        when(~is_layer, col("value"))
        .when(block < 3, col("value") / 2)
        .otherwise(col("value"))
    )
    weights_df = cells_df.join(broadcast(layout), "matrix").select(
        position.alias("position"), value.alias("value")
    )
    return NetworkFiles(network, vocabulary, weights_df)
