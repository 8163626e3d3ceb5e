"""Language identification by sparse multinomial logistic regression on TF-IDF character n-grams.

Spark computes document frequencies over all training documents. The weights are fitted on a bounded sample
with follow-the-regularised-leader (FTRL; McMahan et al., 2013), whose elastic-net penalty leaves most of them
exactly zero. Part of the sample is held out to calibrate the scores by temperature scaling.

Each language has weights only for the n-grams in its own sampled texts, so the sample limits also bound the
size of the model and its optimiser state, regardless of the number of languages.
"""

import itertools
from collections.abc import Collection, Iterable, Iterator
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from chartverse.llm.characters import (
    CodePointBuffer,
    chunked_udf,
    iter_chunk_slices,
    lengths_to_offsets,
    returning_memory,
    to_strings,
)
from chartverse.llm.documents import with_struct_fields
from chartverse.llm.training import (
    SampleBound,
    densify,
    draw_balanced_sample,
    iter_minibatches,
)

UNDETERMINED = "und"

_MAX_ORDER = 4
_BUCKET_BITS = 18
_N_BUCKETS = 2**_BUCKET_BITS
_WINDOW = 2**18
_BATCH_SIZE, _STEPS, _LEARNING_RATE = 16, 800, 2.0
# Each step's softmax covers the batch's languages plus this many random ones, which is usually all of them.
_N_COMPETING_LANGUAGES = 32
# Up to this many languages, a dense weight matrix gives the same scores faster than the sparse one.
_MAX_TABLE_WIDTH = 16
_CALIBRATION_EVERY = 6
_TEMPERATURES = np.geomspace(0.05, 5.0, 101)


@dataclass(frozen=True)
class LanguageModel:
    """A language classifier whose weights are stored in CSR format, with one row per n-gram hash bucket.

    Bucket b spans `offsets[b]:offsets[b + 1]` in `weights` (non-zero values) and `owners` (language indices).
    """

    languages: list[str]
    idf: np.ndarray
    offsets: np.ndarray
    owners: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    @cached_property
    def _table(self) -> np.ndarray:
        table = np.zeros((_N_BUCKETS, len(self.languages)), np.float32)
        table[np.arange(_N_BUCKETS).repeat(np.diff(self.offsets)), self.owners] = (
            self.weights
        )
        return table

    def _weighted_sums(self, buckets: np.ndarray, values: np.ndarray) -> np.ndarray:
        if len(self.languages) <= _MAX_TABLE_WIDTH:
            return values @ self._table.take(buckets, axis=0)
        ends = self.offsets[1:].take(buckets)
        sizes = ends - self.offsets.take(buckets)
        indices = np.repeat(ends - sizes.cumsum(), sizes) + np.arange(sizes.sum())
        return np.bincount(
            self.owners[indices],
            self.weights[indices] * values.repeat(sizes),
            len(self.languages),
        )

    def logits(self, texts: pa.Array) -> np.ndarray:
        """Return uncalibrated scores with one row per text and one column per language."""
        scores = [self._weighted_sums(*row) for row in _tf_idf(texts, self.idf)]
        return np.array(scores, np.float64).reshape(len(texts), len(self.languages))

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Return the most likely language of each text and its probability."""
        languages = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        if self.languages:
            has_letter = np.array(
                [any(map(str.isalpha, text)) for text in to_strings(texts)], bool
            )
            probabilities = np.exp(_log_softmax(self.logits(texts) / self.temperature))[
                has_letter
            ]
            languages[has_letter] = np.array(self.languages, object)[
                probabilities.argmax(axis=1)
            ]
            scores[has_letter] = probabilities.max(axis=1)
        return pa.StructArray.from_arrays(
            [pa.array(languages, pa.string()), scores], ["lang_pred", "score"]
        )


def fit_language_id(
    docs: DataFrame,
    *,
    l1: float = 0.01,
    l2: float = 0.01,
    bound: SampleBound = SampleBound()
) -> LanguageModel:
    """Train a classifier on the documents with a non-null `lang`. `l1` and `l2` are the elastic-net penalties."""
    labelled = docs.filter(col("lang").isNotNull())
    idf = _inverse_frequencies(labelled)
    sample = draw_balanced_sample(labelled, "lang", bound)
    languages, labels = np.unique(np.array(sample.labels, object), return_inverse=True)
    texts = sample.inputs["text"]
    is_holdout = np.zeros(len(labels), bool)
    supports = []
    for language in range(len(languages)):
        rows = np.flatnonzero(labels == language)
        is_holdout[rows[_CALIBRATION_EVERY - 1 :: _CALIBRATION_EVERY]] = True
        supports.append(
            np.flatnonzero(
                _document_frequencies([texts.take(rows[~is_holdout[rows]])])
            ).astype(np.int32)
        )
    optimizer = _FtrlOptimizer(supports, l1, l2)
    rng = np.random.default_rng(bound.seed)
    for batch in iter_minibatches(
        np.flatnonzero(~is_holdout), _BATCH_SIZE, _STEPS, bound.seed
    ):
        candidates = np.union1d(
            labels[batch], rng.permutation(len(languages))[:_N_COMPETING_LANGUAGES]
        )
        optimizer.step(
            *densify(_tf_idf(texts.take(batch), idf)), labels[batch], candidates
        )

    model = LanguageModel(languages.tolist(), idf, *optimizer.sparse_weights())
    if not is_holdout.any():
        return model
    holdout_texts = texts.filter(is_holdout)
    logits = np.concatenate(
        [
            model.logits(holdout_texts[chunk])
            for chunk in iter_chunk_slices(holdout_texts)
        ]
    )
    return replace(
        model,
        temperature=_fit_temperature(
            logits, labels[is_holdout], sample.weights[is_holdout]
        ),
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add the most likely language `lang_pred` and its calibrated probability `score` to `docs`.

    The result is `und` with score 0 if the text is null or has no letters, or if the model has no languages.
    Ties go to the language that sorts first. Rows, including duplicates, are scored independently, and empty
    input gives empty output. Existing result columns are overwritten. Long texts are read in fixed-size windows.
    """
    return with_struct_fields(docs, _predict_language(model), ["lang_pred", "score"])


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    languages: Collection[str] | None = None,
    min_score: float = 0.5,
) -> DataFrame:
    """Keep the documents predicted as one of `languages` (default: all in the model) with at least `min_score`."""
    scored = docs.select(
        struct("*").alias("doc"), _predict_language(model).alias("found")
    )
    is_allowed = col("found.lang_pred").isin(
        list(model.languages if languages is None else languages)
    )
    return scored.filter(is_allowed & (col("found.score") >= min_score)).select("doc.*")


def _predict_language(model: LanguageModel) -> Column:
    return chunked_udf(model.predict, "lang_pred string, score double")("text")


def _ngram_buckets(texts: list[str]) -> list[np.ndarray]:
    """Return a matrix per text in which column i holds the hash buckets of the n-grams ending at position i.

    There is one column per character plus three for padding. Letters are lowercased; all else is a separator.
    """
    # Pad the texts so that no n-gram spans two of them.
    characters = CodePointBuffer([text + " " * (_MAX_ORDER - 2) for text in texts])
    letters = np.pad(
        characters.lowered() * characters.are(np.strings.isalpha), (_MAX_ORDER - 1, 0)
    ) + np.uint32(1)
    n_positions = len(characters.points)
    hashes = np.zeros(n_positions, np.uint32)
    buckets = np.empty((_MAX_ORDER, n_positions), np.uint32)
    for offset in reversed(range(_MAX_ORDER)):
        hashes ^= hashes >> 15
        hashes += letters[offset : offset + n_positions]
        hashes *= np.uint32(0x9E3779B1)
        np.right_shift(hashes, 32 - _BUCKET_BITS, out=buckets[offset])
    return np.hsplit(buckets, characters.bounds[1:-1])


def _count_ngrams_windowed(text: str) -> np.ndarray:
    """Count a long text's n-grams per bucket. Windows overlap to cover the n-grams that cross a boundary."""
    counts = np.zeros(_N_BUCKETS, np.int64)
    for start in range(0, len(text), _WINDOW):
        overlap = min(start, _MAX_ORDER - 1)
        buckets = _ngram_buckets([text[start - overlap : start + _WINDOW]])[0][
            :, overlap:
        ]
        np.add.at(
            counts,
            buckets[:, : _WINDOW if start + _WINDOW < len(text) else None].ravel(),
            1,
        )
    return counts


def _ngram_counts(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each text's distinct buckets and their counts."""
    texts, index_by_bucket = to_strings(texts), np.empty(_N_BUCKETS, np.int32)
    for text, buckets in zip(
        texts, _ngram_buckets([text if len(text) <= _WINDOW else "" for text in texts])
    ):
        if len(text) > _WINDOW:
            buckets = np.arange(_N_BUCKETS)
            counts = _count_ngrams_windowed(text)
        else:
            # Count all occurrences of a bucket at the index of one of them to avoid a sort.
            buckets = buckets.astype(np.intp).ravel()
            index_by_bucket[buckets] = np.arange(len(buckets), dtype=np.int32)
            counts = np.bincount(index_by_bucket.take(buckets))
        nonzero = np.flatnonzero(counts > 0)
        yield buckets.take(nonzero), counts.take(nonzero)


def _tf_idf(
    texts: pa.Array, idf: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for buckets, counts in _ngram_counts(texts):
        values = (1 + np.log(counts, dtype=np.float32)) * idf.take(buckets)
        yield buckets, values / np.sqrt(values @ values)


def _document_frequencies(text_batches: Iterable[pa.Array]) -> np.ndarray:
    """Count the texts in which each bucket occurs."""
    totals = np.zeros(_N_BUCKETS, np.int32)
    for texts in text_batches:
        for chunk in iter_chunk_slices(texts):
            for buckets, _ in _ngram_counts(texts[chunk]):
                np.add.at(totals, buckets, np.int32(1))
    return totals


def _inverse_frequencies(docs: DataFrame) -> np.ndarray:
    """Compute the smoothed IDF of every bucket. Each task emits one partial count per bucket."""

    @returning_memory
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = _document_frequencies(batch["text"] for batch in batches)
        yield pa.record_batch(
            {"bucket": np.flatnonzero(totals), "n": totals[totals > 0]}
        )

    partial_counts = docs.select("text").mapInArrow(
        count_partition, "bucket bigint, n int"
    )
    bucket_counts = (
        partial_counts.groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    )
    frequencies = np.bincount(
        bucket_counts["bucket"].to_numpy(), bucket_counts["n"].to_numpy(), _N_BUCKETS
    )
    # Every text ends in a separator, so the maximum frequency equals the number of texts.
    return (1 + np.log((1 + frequencies.max()) / (1 + frequencies))).astype(np.float32)


def _log_softmax(logits: np.ndarray) -> np.ndarray:
    shifted = logits - logits.max(axis=1, keepdims=True)
    return shifted - np.log(np.exp(shifted).sum(axis=1, keepdims=True))


class _FtrlOptimizer:
    """FTRL-Proximal optimiser that tracks each weight's adjusted gradient sum and sum of squared gradients.

    Weights are stored contiguously by language, one per bucket in that language's entry of `supports`.
    """

    def __init__(self, supports: list[np.ndarray], l1: float, l2: float):
        self.supports = supports
        self.firsts = lengths_to_offsets([*map(len, supports)])
        self.sums, self.squares = np.zeros((2, self.firsts[-1]), np.float32)
        self.l1, self.l2 = l1, l2

    def weights(self, indices: np.ndarray | slice) -> np.ndarray:
        """Return the weights that minimise the cumulative linearised loss plus the penalties."""
        sums = self.sums[indices]
        denominator = (1 + np.sqrt(self.squares[indices])) / _LEARNING_RATE + self.l2
        return (np.clip(sums, -self.l1, self.l1) - sums) / denominator

    def step(
        self,
        buckets: np.ndarray,
        features: np.ndarray,
        labels: np.ndarray,
        candidates: np.ndarray,
    ) -> None:
        """Update the state with one batch's cross-entropy gradient over the languages in `candidates`."""
        column_by_bucket = np.full(_N_BUCKETS, -1, np.int32)
        index_pairs = []
        column_by_bucket[buckets] = np.arange(len(buckets))
        for position, language in enumerate(candidates):
            columns = column_by_bucket.take(self.supports[language])
            active = np.flatnonzero(columns >= 0)
            index_pairs.append(
                (
                    self.firsts[language] + active,
                    columns.take(active) * len(candidates) + position,
                )
            )
        weight_indices, matrix_indices = map(np.concatenate, zip(*index_pairs))
        weights = self.weights(weight_indices)
        matrix = np.zeros((len(buckets), len(candidates)), np.float32)
        matrix.put(matrix_indices, weights)

        errors = np.exp(_log_softmax(features @ matrix)) - (
            labels[:, None] == candidates
        )
        gradient = (features.T @ errors).take(matrix_indices)
        old_squares = self.squares[weight_indices]
        new_squares = self.squares[weight_indices] = old_squares + gradient**2
        self.sums[weight_indices] += (
            gradient
            - (np.sqrt(new_squares) - np.sqrt(old_squares)) / _LEARNING_RATE * weights
        )

    def sparse_weights(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the CSR arrays `offsets`, `owners` and `weights` for a `LanguageModel`."""
        spans = [*itertools.starmap(slice, itertools.pairwise(self.firsts))]
        sizes = np.zeros(_N_BUCKETS, np.int32)
        for support, span in zip(self.supports, spans):
            sizes[support[self.weights(span) != 0]] += 1
        offsets = lengths_to_offsets(sizes).astype(np.int32)
        cursors = offsets.copy()
        lang_ids = np.empty(offsets[-1], np.int32)
        weights = np.empty(offsets[-1], np.float32)
        for language, (support, span) in enumerate(zip(self.supports, spans)):
            lang_weights = self.weights(span)
            buckets = support[lang_weights != 0]
            lang_ids[cursors[buckets]], weights[cursors[buckets]] = (
                language,
                lang_weights[lang_weights != 0],
            )
            cursors[buckets] += 1
        return offsets, lang_ids, weights


def _fit_temperature(
    logits: np.ndarray, labels: np.ndarray, sample_weights: np.ndarray
) -> float:
    """Grid-search for the temperature that minimises the weighted cross-entropy.

    Labels are smoothed by one pseudo-count, as in Platt scaling, so that a perfectly classified sample
    does not produce overconfident probabilities.
    """
    smoothing = 1 / (len(labels) + 1)
    one_hot = labels[:, None] == np.arange(logits.shape[1])
    targets = (
        one_hot * (1 - smoothing) + smoothing / logits.shape[1]
    ) * sample_weights[:, None]
    return float(
        max(
            _TEMPERATURES,
            key=lambda temperature: np.sum(
                targets * _log_softmax(logits / temperature)
            ),
        )
    )
