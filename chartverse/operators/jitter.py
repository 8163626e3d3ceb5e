"""Vocabulary augmentation: add random noise to a word's vector and substitute the nearest word."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, get, lit, posexplode

from chartverse.functions.seeded import DEFAULT_SEED, seeded_hash
from chartverse.functions.text import MARKERS
from chartverse.operators.arrays import not_null_mask, to_list_array, to_matrix
from chartverse.operators.cosine import ExactSearch, l2_normalize
from chartverse.operators.joins import skew_safe_join
from chartverse.operators.search import with_neighbors
from chartverse.operators.sequences import collect_in_order
from chartverse.operators.sizing import Sized
from chartverse.scratch import materialize

# Variance of the noise added to each vector component.
NOISE_VARIANCE = 0.2

_TOKEN_BATCH_SIZE = 10_000
_TOKENS_PER_SLICE = 100_000


def _add_gaussian_noise(
    vectors: np.ndarray, keys: np.ndarray, steps: np.ndarray, variance: float
) -> np.ndarray:
    """Add Gaussian noise to each vector by applying Box-Muller to a segment of its key's SplitMix64 sequence."""
    counters = steps.astype(np.int64)[:, None] * vectors.shape[1] + np.arange(
        vectors.shape[1]
    )
    state = (
        keys.view(np.uint64)[:, None] + counters.view(np.uint64) * 0x9E3779B97F4A7C15
    )
    state = (state ^ (state >> 30)) * 0xBF58476D1CE4E5B9
    state = (state ^ (state >> 27)) * 0x94D049BB133111EB
    state ^= state >> 31
    radius = np.sqrt(-2 * variance * np.log(((state >> 32) + 0.5) / 2**32))
    return vectors + radius * np.cos((state & 0xFFFFFFFF) * (2 * np.pi / 2**32))


def _jitter_rows(
    df: DataFrame,
    key: str,
    column: str,
    index: Sized,
    variance: float,
    seed: int,
    excluded_words: Sequence[str],
) -> DataFrame:
    """Implement `jitter_words` for rows with the composite key (`key`, `step`), skipping `excluded_words`."""

    def add_noise(vectors: pa.Array, keys: pa.Array, steps: pa.Array) -> pa.Array:
        not_null = not_null_mask(vectors)
        noisy = _add_gaussian_noise(
            to_matrix(vectors),
            keys.to_numpy()[not_null],
            steps.to_numpy()[not_null],
            variance,
        )
        return to_list_array(noisy.ravel(), len(vectors), not_null)

    eligible_words = index.frame.filter(
        ~col("word").isin(*excluded_words)
    ).withColumnRenamed("word", column)
    noisy_vector = arrow_udf(add_noise, "array<double>")(
        "vector", seeded_hash(seed, "noise", key), "step"
    )
    noisy = skew_safe_join(df, index.reshaped(eligible_words), [column], "left")
    noisy = noisy.select(*df.columns, noisy_vector.alias("noisy_vector"))
    nearest = with_neighbors(noisy, [key, "step"], "noisy_vector", index, 1)
    return nearest.select(
        *noisy.columns,
        coalesce(get("neighbors", 0)["neighbor"], column).alias("new_word"),
    )


def jitter_words(
    df: DataFrame,
    key: str,
    column: str,
    index: Sized,
    variance: float = NOISE_VARIANCE,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add `noisy_vector`, the vector of the word in `column` plus noise, and its nearest neighbour `new_word`.

    The noise depends only on `seed` and the row's unique `key`. Words without a vector are left unchanged.
    """
    return _jitter_rows(
        df.withColumn("step", lit(0)), key, column, index, variance, seed, ()
    ).drop("step")


def _iter_bounded_slices(
    batches: Iterator[tuple[pa.Array, pa.Array]],
) -> Iterator[tuple[pa.Array, pa.Array]]:
    """Split batches of sequences and keys at row boundaries into slices with a bounded token count."""
    for sequences, keys in batches:
        lengths = sequences.value_lengths().to_numpy()
        starts = np.unique(
            (lengths.cumsum() - lengths) // _TOKENS_PER_SLICE, return_index=True
        )[1].tolist()
        for start, end in zip(starts, [*starts[1:], len(keys)]):
            yield sequences[start:end], keys[start:end]


def jitter_sequences(
    df: DataFrame,
    key: str,
    column: str,
    index: Sized,
    variance: float = NOISE_VARIANCE,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add `varied_tokens` by independently jittering each non-marker token in `column`, as in `jitter_words`.

    If the index can be broadcast, arrays are processed whole. Otherwise they are exploded, with the same result.
    """
    if not index.is_small:
        df = materialize(df)
        tokens = df.select(key, posexplode(column).alias("step", "token"))
        jittered = _jitter_rows(
            tokens, key, "token", index, variance, seed, MARKERS
        ).groupBy(key)
        return df.join(
            jittered.agg(collect_in_order("new_word", "step").alias("varied_tokens")),
            key,
            "left",
        )
    broadcast_index = df.sparkSession.sparkContext.broadcast(
        index.to_arrow().sort_by("word")
    )

    def jitter_batches(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        words = broadcast_index.value["word"].combine_chunks()
        vectors = to_matrix(broadcast_index.value["vector"])
        search = ExactSearch(l2_normalize(vectors))
        for sequences, keys in _iter_bounded_slices(batches):
            tokens = sequences.flatten()
            row_indices = sequences.value_parent_indices().to_numpy()
            offsets = np.append(0, sequences.value_lengths().to_numpy().cumsum())
            vocab_indices = pc.index_in(tokens, words)
            is_eligible = not_null_mask(vocab_indices) & ~not_null_mask(
                pc.index_in(tokens, pa.array(MARKERS))
            )
            word_ids, seeds = (
                np.array(vocab_indices.filter(is_eligible)),
                keys.to_numpy()[row_indices[is_eligible]],
            )
            steps = np.flatnonzero(is_eligible) - offsets[row_indices[is_eligible]]
            for chunk in (
                slice(i, i + _TOKEN_BATCH_SIZE)
                for i in range(0, len(word_ids), _TOKEN_BATCH_SIZE)
            ):
                noisy = _add_gaussian_noise(
                    vectors[word_ids[chunk]], seeds[chunk], steps[chunk], variance
                )
                word_ids[chunk] = search.nearest(l2_normalize(noisy), 1)[0].ravel()
            yield pa.ListArray.from_arrays(
                offsets, pc.replace_with_mask(tokens, is_eligible, words.take(word_ids))
            )

    jittered = arrow_udf(jitter_batches, "array<string>")
    return df.withColumn(
        "varied_tokens", jittered(column, seeded_hash(seed, "noise", key))
    )
