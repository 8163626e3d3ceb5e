"""Tests that task failures and retries do not affect counts, models or stored tables."""

from pyspark import TaskContext
from pyspark.sql import DataFrame

from chartverse.operators.language import fit_next_token
from chartverse.operators.sequences import song_blocks
from chartverse.operators.sizing import measure
from chartverse.operators.vocabulary import frequency_vocab
from chartverse.sources.stores import AppendTable
from chartverse.sources.tables import read_table
from tests.support import assert_same_rows, reference_sql_rows


def fail_first_task_attempt(df: DataFrame) -> DataFrame:
    """Pass rows through unchanged, failing each task's first attempt after it emits its rows."""

    def emit_then_fail_once(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("failure made up for the test")

    return df.mapInArrow(emit_then_fail_once, df.schema)


def test_measure_does_not_double_count_on_task_retry(spark):
    table = measure(
        fail_first_task_attempt(spark.range(1000, numPartitions=2)), total="sum(id)"
    )
    assert (table.n_rows, table.metrics, table.frame.count()) == (
        1000,
        {"total": 499_500},
        1000,
    )


def test_append_does_not_duplicate_rows_on_task_retry(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), "id bigint")
    df = spark.range(1000, numPartitions=2)
    table.append(fail_first_task_attempt(df))
    assert_same_rows(table.read(), df)


def test_fitted_model_is_unaffected_by_task_retry(spark, awkward_dir, at_scale):
    tokens = fail_first_task_attempt(read_table(spark, awkward_dir, "song_tokens"))
    vocabulary = frequency_vocab(tokens)
    model = fit_next_token(song_blocks(tokens, vocabulary), vocabulary)
    assert_same_rows(
        model.seen_pairs(), reference_sql_rows("next_token_model", awkward_dir)
    )
