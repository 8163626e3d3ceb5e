"""Count-based n-gram models with more than one token of context.

P0 and P1 are the U and P of `language`. With `n` the count of a token after a context of k tokens, `c` the total
count of tokens after that context, and V the vocabulary size,

    Pk = (n + V * P(k-1)) / (c + V)

so rare contexts are smoothed toward the lower-order model. With fewer than k preceding tokens, Pk backs off to P(k-1).
"""

import itertools
from collections.abc import Iterator, Sequence
from dataclasses import replace
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    lit,
    monotonically_increasing_id,
    size,
    try_element_at,
)

from chartverse.operators import parcels
from chartverse.operators.arrays import to_list_array
from chartverse.operators.joins import skew_safe_join
from chartverse.operators.language import (
    MIX_WEIGHT,
    NextTokenModel,
    fit_next_token,
    surprisal,
)
from chartverse.operators.sequences import ngrams
from chartverse.operators.sizing import Sized, measure
from chartverse.scratch import store

CONTEXT_LENGTH = 3

# Padding id for positions before the start of a song.
_NO_TOKEN_ID = -1
_COUNTS_SCHEMA = "context array<int>, token_id int, n bigint, context_n bigint"


def _context_columns(context_length: int) -> list[str]:
    """Return the column names for the preceding token ids, most recent first."""
    return [f"back_{lag}" for lag in range(1, context_length + 1)]


def _extract_targets(
    blocks: DataFrame, context_cols: list[str], *keep_cols: str
) -> DataFrame:
    """Return every token except the first of each song, with its preceding token ids."""
    targets = ngrams(blocks, context_cols[::-1], *keep_cols).dropna(
        subset=context_cols[0]
    )
    return targets.select(*keep_cols, *context_cols, "token_id").fillna(
        _NO_TOKEN_ID, context_cols
    )


def _sum_counts(
    table: pa.Table, keys: Sequence[str], output_col: str = "n"
) -> pa.Table:
    return (
        table.group_by(keys, use_threads=False)
        .aggregate([("n", "sum")])
        .rename_columns({"n_sum": output_col})
    )


def fit_long_context(
    blocks: DataFrame, vocabulary: Sized, context_length: int = CONTEXT_LENGTH
) -> NextTokenModel:
    """Count the n-grams within each song for contexts of up to `context_length` tokens, without pruning.

    Targets are partitioned by their two preceding ids, so one shuffle covers all context lengths of two or more.
    """
    if context_length < 0:
        raise ValueError("A context cannot have a negative length.")
    model = fit_next_token(blocks, vocabulary, MIX_WEIGHT if context_length else 0.0)
    if context_length < 2:
        return model
    context_cols = _context_columns(context_length)
    ngram_cols = [*context_cols, "token_id"]

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = pa.table(dict.fromkeys([*ngram_cols, "n"], np.int64([])))
        for chunk in parcels.unpack_batches(batches, ngram_cols):
            counts = _sum_counts(
                pa.concat_tables(
                    [counts, chunk.append_column("n", [np.ones(len(chunk), np.int64)])]
                ),
                ngram_cols,
            )
        # Roll up shorter contexts from the highest-order counts to avoid rescanning the tokens.
        for keys in map(_context_columns, range(2, context_length + 1)):
            rollup = _sum_counts(
                counts.filter(pc.not_equal(counts[keys[-1]], _NO_TOKEN_ID)),
                [*keys, "token_id"],
            )
            rollup = rollup.join(
                _sum_counts(rollup, keys, "context_n"), keys, use_threads=False
            )
            for batch in rollup.sort_by(
                [(name, "ascending") for name in (*keys, "token_id")]
            ).to_batches(2**15):
                ids = np.column_stack(
                    [batch[name].to_numpy() for name in reversed(keys)]
                ).astype(np.int32)
                columns = {
                    "context": to_list_array(ids.ravel(), len(ids)),
                    "token_id": batch["token_id"].cast(pa.int32()),
                }
                yield pa.record_batch(
                    columns | {name: batch[name] for name in ("n", "context_n")}
                )

    n_targets = model.tokens.frame.agg(F.sum("context_n")).first()[0] or 0
    n_buckets = parcels.bucket_count(blocks.sparkSession, n_targets)
    partitioned = parcels.repartition_by_bucket(
        parcels.pack_rows(
            _extract_targets(blocks, context_cols), context_cols[:2], n_buckets
        ),
        n_buckets,
    )
    return replace(
        model,
        context_length=context_length,
        longer=measure(partitioned.mapInArrow(count_ngrams, _COUNTS_SCHEMA), store),
    )


def song_losses_by_length(model: NextTokenModel, blocks: DataFrame) -> DataFrame:
    """Return `n_targets` and `losses` (mean cross-entropy under P0, P1, ...) for every song with a target."""
    indexed = blocks.select(
        "song_id",
        "token_ids",
        "recent_ids",
        monotonically_increasing_id().alias("block_id"),
    )
    indexed = measure(indexed, store, n_tokens="coalesce(sum(size(token_ids)), 0)")
    targets = _extract_targets(
        indexed.frame, _context_columns(model.context_length), "block_id"
    )
    if model.context_length > 1:
        targets = _with_counts(model, targets, indexed.metrics["n_tokens"])
    prob_cols = [f"p{length}" for length in range(model.context_length + 1)]
    loss_sums = (F.sum(surprisal(name)).alias(name) for name in prob_cols)
    per_block = (
        _with_probabilities(model, targets)
        .groupBy("block_id")
        .agg(count("*").alias("n_targets"), *loss_sums)
    )
    per_song = per_block.join(
        indexed.frame.select("block_id", "song_id").hint("merge"), "block_id"
    ).groupBy("song_id")
    losses = array(*(F.sum(name) / F.sum("n_targets") for name in prob_cols))
    return per_song.agg(F.sum("n_targets").alias("n_targets"), losses.alias("losses"))


def _with_counts(
    model: NextTokenModel, targets: DataFrame, n_targets: int
) -> DataFrame:
    """Return each target's `block_id`, previous id and `token_id`, with the model's counts `n2`, `c2`, `n3`, ...

    One shuffle co-partitions the targets with the counts for their contexts, and a second regroups them by block.
    """
    context_cols = _context_columns(model.context_length)
    lengths = range(2, model.context_length + 1)
    ids = (
        coalesce(try_element_at("context", lit(-lag)), lit(_NO_TOKEN_ID))
        for lag in (1, *lengths)
    )
    count_cols = [*context_cols, "length", "token_id", "n", "context_n"]
    target_cols = targets.columns
    counts = model.longer.frame.select(*ids, size("context"), *count_cols[-3:]).toDF(
        *count_cols
    )
    output_cols = [
        "block_id",
        context_cols[0],
        "token_id",
        *(f"{prefix}{length}" for length in lengths for prefix in "nc"),
    ]
    n_buckets = parcels.bucket_count(
        targets.sparkSession, max(n_targets, model.longer.n_rows)
    )

    def join_counts(lookup: pa.Table, rows: pa.Table) -> pa.RecordBatch:
        for length in lengths:
            keys = context_cols[:length]
            length_counts = lookup.filter(pc.equal(lookup["length"], length))
            ngram_counts = length_counts.select(
                [*keys, "token_id", "n"]
            ).rename_columns({"n": f"n{length}"})
            totals = length_counts.group_by(keys, use_threads=False).aggregate(
                [("context_n", "max")]
            )
            rows = rows.join(ngram_counts, [*keys, "token_id"], use_threads=False)
            rows = rows.join(
                totals.rename_columns({"context_n_max": f"c{length}"}),
                keys,
                use_threads=False,
            )
        columns = [rows[name].fill_null(0).to_numpy() for name in output_cols]
        return parcels.pack(columns, columns[0] % n_buckets)

    def join_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lookup = pa.table(dict.fromkeys(count_cols, np.int64([])))
        parts = (
            (is_target, batch.filter(pc.equal(batch["asks"], is_target)))
            for batch in batches
            for is_target in (False, True)
        )
        for is_target, group in itertools.groupby(
            (part for part in parts if len(part[1])), itemgetter(0)
        ):
            chunks = parcels.unpack_batches(
                map(itemgetter(1), group), target_cols if is_target else count_cols
            )
            if is_target:
                yield from (join_counts(lookup, chunk) for chunk in chunks)
            else:
                lookup = pa.concat_tables(chunks)

    join_sides = (
        parcels.pack_rows(df, context_cols[:2], n_buckets).withColumn(
            "asks", lit(df is targets)
        )
        for df in (counts, targets)
    )
    copartitioned = parcels.repartition_by_bucket(
        DataFrame.union(*join_sides), n_buckets
    ).sortWithinPartitions("asks")
    return parcels.unpack_rows(
        parcels.repartition_by_bucket(
            copartitioned.mapInArrow(join_partition, parcels.PACKED_BATCH_SCHEMA),
            n_buckets,
        ),
        output_cols,
    )


def _with_probabilities(model: NextTokenModel, targets: DataFrame) -> DataFrame:
    """Given targets with their counts, add the probability at each context length as `p0`, `p1`, ..."""
    pairs = targets.withColumns(
        {
            "context_id": col("back_1").cast("int"),
            "token_id": col("token_id").cast("int"),
        }
    )
    scored = model.score(pairs).withColumnRenamed("prob", "p1")
    scored = skew_safe_join(
        scored, model.tokens.select("token_id", "unigram AS p0"), ["token_id"]
    )
    vocab_size = model.tokens.n_rows
    for length in range(2, model.context_length + 1):
        smoothed = (col(f"n{length}") + vocab_size * col(f"p{length - 1}")) / (
            col(f"c{length}") + vocab_size
        )
        scored = scored.withColumn(f"p{length}", smoothed)
    return scored
