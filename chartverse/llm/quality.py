"""Document quality scoring with a factorization machine (Rendle, 2010).

Each document is a sparse vector x of hashed words, binned text statistics and metadata. Its logit is
w0 + sum(w[i] x[i]) + the sum over pairs i < j of <v[i], v[j]> x[i] x[j]. Pairwise interactions are never
materialized: per factor, they sum to (sum(v x)^2 - sum((v x)^2)) / 2, which takes one pass over the features.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, ceil, lit, log2, pmod, signum, xxhash64
from pyspark.sql.types import NumericType

from chartverse.llm.characters import (
    CodePointBuffer,
    WordSpans,
    chunked_udf,
    iter_chunk_slices,
    iter_passages,
    to_strings,
)
from chartverse.llm.training import (
    SampleBound,
    SparseRows,
    densify,
    draw_balanced_sample,
    iter_minibatches,
    sigmoid,
)

# Feature layout: hashed words, the bias term w0, the bins of each statistic, then metadata.
_WORD_BITS = 18
_N_STATISTICS, _BINS = 11, 12
_BIAS_INDEX = 2**_WORD_BITS
_FIRST_BIN = _BIAS_INDEX + 1
_FIRST_METADATA = _FIRST_BIN + _N_STATISTICS * (_BINS + 1)
_METADATA_BUCKETS = 4096

# Feature value of each statistic or metadata field, relative to the word features, which have unit L2 norm.
_FIELD_VALUE = 0.5
_BATCH_SIZE, _STEPS, _LEARNING_RATE = 16, 800, 0.2
_WORD_END = re.compile(r"\s")
_PUNCTUATION = ".,;:?'\"()-"


@dataclass(frozen=True)
class QualityModel:
    """Fitted parameters (one row per feature: linear weight, then latent factors) and the metadata columns used."""

    parameters: np.ndarray
    metadata: Sequence[str]

    def logit(self, indices: np.ndarray, values: np.ndarray) -> float:
        """Compute the logit of one sparse vector, in time linear in its number of features."""
        params = self.parameters.take(indices, axis=0)
        sums = values @ params
        squares = (values * values) @ (params * params)
        return float(sums[0] + 0.5 * np.sum(sums[1:] ** 2 - squares[1:]))

    def scores(self, texts: pa.Array, metadata: pa.Array) -> pa.Array:
        """Return the probability that each document is high quality."""
        return pa.array(
            sigmoid(
                np.array(
                    [
                        self.logit(*vector)
                        for vector in _build_feature_vectors(texts, metadata)
                    ]
                )
            )
        )


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    *,
    metadata: Sequence[str] = (),
    rank: int = 8,
    l2: float = 0.002,
    bound: SampleBound = SampleBound(),
) -> QualityModel:
    """Fit a quality model on a sample of the labeled documents, limited by `bound`.

    `labels` has the columns `doc_id` and `quality` (0 or 1). `metadata` lists columns of `docs` to use as extra
    features. Numeric columns are bucketed by order of magnitude, all others are categorical, and null is its own
    category. `rank` is the number of latent factors, and `l2` the regularization strength for the parameters
    updated in each AdaGrad step. Without any labels, every score is about 0.5.
    """
    sample = draw_balanced_sample(
        docs,
        "quality",
        bound,
        labels,
        [_metadata_features(docs, metadata).alias("metadata")],
    )
    texts = sample.inputs["text"]
    metadata_indices = sample.inputs["metadata"]
    targets = np.array(sample.labels, bool)
    vectors = [
        vector
        for chunk in iter_chunk_slices(texts)
        for vector in _build_feature_vectors(texts[chunk], metadata_indices[chunk])
    ]

    # Initialize word factors to zero so that words unseen in training have no effect.
    parameters = np.zeros(
        (_FIRST_METADATA + _METADATA_BUCKETS * len(metadata), 1 + rank), np.float32
    )
    parameters[_FIRST_BIN:, 1:] = np.random.default_rng(bound.seed).normal(
        0, 0.02, parameters[_FIRST_BIN:, 1:].shape
    )
    squared_grad_sums = np.full_like(parameters, 0.1)
    for batch in iter_minibatches(
        np.arange(len(vectors)), _BATCH_SIZE, _STEPS, bound.seed
    ):
        active_features, x = densify(vectors[i] for i in batch)
        active_params = parameters[active_features]
        gradient = (
            _gradient(active_params, x, targets[batch], sample.weights[batch])
            + l2 * active_params
        )
        updated_sums = squared_grad_sums[active_features] = (
            squared_grad_sums[active_features] + gradient**2
        )
        parameters[active_features] = (
            active_params - _LEARNING_RATE * gradient / np.sqrt(updated_sums)
        )
    return QualityModel(parameters, tuple(metadata))


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add a quality `score` between 0 and 1 to `docs`, replacing any existing `score` column.

    Null or empty texts are scored on their statistics and metadata alone. Rows are scored independently,
    including duplicates, and empty input gives empty output. Long texts are processed in passages.
    """
    score_udf = chunked_udf(model.scores, "double")
    return docs.withColumn(
        "score", score_udf("text", _metadata_features(docs, model.metadata))
    )


def _gradient(
    params: np.ndarray, x: np.ndarray, targets: np.ndarray, sample_weights: np.ndarray
) -> np.ndarray:
    """Compute the weighted log loss gradient on the dense batch `x` with respect to its features' `params`."""
    factors = params[:, 1:]
    sums = x @ params
    x_squared = x * x
    logits = sums[:, 0] + 0.5 * np.sum(
        sums[:, 1:] ** 2 - x_squared @ factors**2, axis=1
    )
    errors = (sample_weights * (sigmoid(logits) - targets)).astype(params.dtype)
    factor_gradients = (
        x.T @ (errors[:, None] * sums[:, 1:]) - (errors @ x_squared)[:, None] * factors
    )
    return np.column_stack([errors @ x, factor_gradients])


def _metadata_features(docs: DataFrame, columns: Sequence[str]) -> Column:
    features = []
    for idx, name in enumerate(columns):
        value = docs[name]
        if isinstance(docs.schema[name].dataType, NumericType):
            value = signum(value) * ceil(log2(F.abs(value.cast("double")) + 1))
        bucket = pmod(xxhash64(value.cast("string")), lit(_METADATA_BUCKETS))
        features.append(_FIRST_METADATA + idx * _METADATA_BUCKETS + bucket)
    return array(*features).cast("array<int>")


def _count_text_features(texts: list[str]) -> tuple[SparseRows, np.ndarray, np.ndarray]:
    """Return per-text hashed word counts, per-text totals for `_compute_text_statistics`, and all word hashes."""
    characters = CodePointBuffer(texts)
    words = WordSpans(characters.lowered(), ~characters.are(np.strings.isspace))
    text_indices = characters.text_of(words.starts)
    hashes = words.hashes()
    is_repeat = np.append(
        False, (hashes[1:] == hashes[:-1]) & (text_indices[1:] == text_indices[:-1])
    )[: len(text_indices)]
    word_totals = (
        np.bincount(text_indices, weights, len(texts))
        for weights in (is_repeat, None, words.lengths)
    )
    class_masks = map(
        characters.are, (np.strings.isalpha, np.strings.isupper, np.strings.isdigit)
    )
    masks = (*class_masks, characters.are_in(_PUNCTUATION))
    char_totals = (
        np.add.reduceat(mask, characters.bounds[:-1], dtype=np.int32) for mask in masks
    )
    counts = SparseRows.counting(
        text_indices, hashes >> (64 - _WORD_BITS), len(texts), _WORD_BITS
    )
    return counts, np.column_stack([*word_totals, *char_totals]).astype(float), hashes


def _count_chunk_features(
    texts: list[str],
) -> tuple[list[tuple[np.ndarray, np.ndarray]], np.ndarray]:
    """Return word counts and totals for a chunk. Only its last text can be long, so that one is summed by passage."""
    passages = [passage for _, passage in iter_passages(texts[-1], _WORD_END)]
    counts, totals, hashes = _count_text_features(
        [*texts[:-1], "" if passages[1:] else passages[0]]
    )
    if not passages[1:]:
        return list(counts), totals
    merged_counts = np.zeros(2**_WORD_BITS)
    last_word_hash = hashes[:0]
    for passage_counts, passage_totals, hashes in (
        _count_text_features([passage]) for passage in passages if passage.strip()
    ):
        merged_counts[passage_counts.columns] += passage_counts.values
        totals[-1] += passage_totals[0]
        totals[-1, 0] += hashes[0] in last_word_hash
        last_word_hash = hashes[-1:]
    return [
        *list(counts)[:-1],
        (
            np.flatnonzero(merged_counts),
            merged_counts[merged_counts > 0].astype(np.float32),
        ),
    ], totals


def _build_feature_vectors(
    texts: pa.Array, metadata: pa.Array
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Build a sparse (indices, values) feature vector for each document."""
    texts = to_strings(texts)
    counts, totals = _count_chunk_features(texts)

    # Interpolate each statistic between its two nearest bins so that the score varies smoothly.
    bin_positions = (
        _compute_text_statistics(
            texts, [len(buckets) for buckets, _ in counts], totals
        ).clip(0.0, 0.9999)
        * _BINS
    )
    lower_bins = (
        _FIRST_BIN + np.arange(_N_STATISTICS) * (_BINS + 1) + bin_positions.astype(int)
    )
    metadata_indices = metadata.flatten().to_numpy()
    indicator_indices = np.column_stack(
        [
            np.full(len(texts), _BIAS_INDEX),
            metadata_indices.reshape(len(texts), len(metadata_indices) // len(texts)),
        ]
    )
    field_indices = np.hstack([lower_bins, lower_bins + 1, indicator_indices]).astype(
        np.int32
    )
    field_values = _FIELD_VALUE * np.hstack(
        [1 - bin_positions % 1, bin_positions % 1, np.ones(indicator_indices.shape)]
    ).astype(np.float32)
    return [
        (
            np.concatenate([buckets, field_indices[row]]),
            np.concatenate(
                [np.sqrt(word_counts / word_counts.sum()), field_values[row]]
            ),
        )
        for row, (buckets, word_counts) in enumerate(counts)
    ]


def _compute_text_statistics(
    texts: list[str], n_distinct_words: list[int], totals: np.ndarray
) -> np.ndarray:
    """Compute structural statistics for each text, scaled to roughly [0, 1]."""
    lines_per_text = ([line for line in text.split("\n") if line] for text in texts)
    n_lines, n_distinct_lines = np.transpose(
        [(max(len(lines), 1), len(set(lines))) for lines in lines_per_text]
    )
    n_consecutive_repeats = totals[:, 0]
    n_words = np.maximum(totals[:, 1], 1)
    non_space_ratio, letter_ratio, upper_ratio, digit_ratio, punct_ratio = totals.T[
        2:
    ] / [len(text) + 1 for text in texts]
    statistics = {
        "length": np.log2(n_words) / 16,
        "word length": totals[:, 2] / n_words / 16,
        "line length": np.log2(1 + n_words / n_lines) / 12,
        "letters": letter_ratio,
        "capitals": np.sqrt(upper_ratio),
        "digits": np.sqrt(digit_ratio),
        "punctuation": np.sqrt(punct_ratio),
        "symbols": np.sqrt(
            np.maximum(non_space_ratio - letter_ratio - digit_ratio - punct_ratio, 0)
        ),
        "distinct words": n_distinct_words / n_words,
        "words said twice in a row": n_consecutive_repeats / n_words,
        "distinct lines": n_distinct_lines / n_lines,
    }
    return np.column_stack(list(statistics.values()))
