"""Toxicity classification by multiple-instance learning: a document is toxic if any of its sentences is.

Sentence probabilities come from a logistic model over hashed features (cues): unigrams, word prefixes and
bigrams. The document probability is their noisy-OR, 1 - prod(1 - p). Only documents are labelled; the noisy-OR
gradient attributes each label to the sentences that best explain it, so the fitted model can locate them.
Weights are sparse and non-negative, so adding benign text cannot offset a toxic sentence.
"""

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from chartverse.llm.characters import (
    CodePointBuffer,
    WordSpans,
    chunked_udf,
    iter_chunk_slices,
    count_values,
    iter_passages,
    splitmix64,
    to_strings,
)
from chartverse.llm.documents import with_struct_fields
from chartverse.llm.training import Sample, SampleBound, draw_balanced_sample, sigmoid

# Sentence terminators: _STOPS apply only before whitespace, _BREAKS apply anywhere.
_STOPS, _BREAKS = ".!?…", "\n。！？"
_SENTENCE_END = re.compile(rf"[{_BREAKS}]|[{_STOPS}]\s")
_STEM_LENGTHS = (3, 4, 5, 6, 7)

# Minimum G-test statistic for a feature's association with toxic documents (1% significance level).
_MIN_EVIDENCE = 6.6
_STEPS, _LEARNING_RATE = 300, 0.2
_FIRST_WEIGHT, _FIRST_BIAS = 2.0, -7.0
_DROPOUT_RATE = 0.6
# Assume a sentence with no matching features is almost certainly benign; a small sample cannot establish this.
_PRIOR_BIAS = -14.0
_FILTER_BITS = 20


class _Sentences:
    """Spans of the sentences that contain at least one word, with the hashed features (`cues`) of each word."""

    def __init__(self, texts: list[str]):
        characters = CodePointBuffer(texts)
        is_space = characters.are(np.strings.isspace)
        is_terminator = characters.are_in(_BREAKS) | characters.are_in(
            _STOPS
        ) & np.roll(is_space, -1)
        words = WordSpans(characters.lowered(), characters.are(np.strings.isalnum))

        terminators = np.flatnonzero(is_terminator)
        next_terminator = terminators[np.searchsorted(terminators, words.starts)]
        is_first_word = np.diff(next_terminator, prepend=-1) > 0
        self.sentence_of_word = np.cumsum(is_first_word) - 1
        self.text = characters.text_of(words.starts[is_first_word])
        ends = next_terminator[is_first_word]
        text_offsets = characters.bounds[self.text]
        self.start = words.starts[is_first_word] - text_offsets
        self.end = ends + ~is_space[ends] - text_offsets

        unigrams = words.hashes()
        bigrams = np.where(
            is_first_word, 0, splitmix64(np.roll(unigrams, 1)) + unigrams
        )
        prefixes = [
            np.where(words.lengths >= length, ~words.hashes(length), 0)
            for length in _STEM_LENGTHS
        ]
        # One row per feature type; 0 means the word has no feature of that type.
        self.cues = np.stack([unigrams, bigrams, *prefixes])

    def holding(self, vocabulary: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return distinct (sentence index, feature index) pairs for the features in the sorted `vocabulary`."""
        features = self.cues.ravel()
        prefilter = np.zeros(2**_FILTER_BITS, bool)
        prefilter[vocabulary >> (64 - _FILTER_BITS)] = True
        candidates = np.flatnonzero(
            prefilter.take((features >> (64 - _FILTER_BITS)).view(np.int64))
        )
        indices = np.minimum(
            np.searchsorted(vocabulary, features[candidates]), len(vocabulary) - 1
        )
        hit = vocabulary[indices] == features[candidates]
        return _distinct_pairs(
            self.sentence_of_word[candidates[hit] % max(self.cues.shape[1], 1)],
            indices[hit],
        )


def _distinct_pairs(
    first: np.ndarray, second: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    pairs, _ = count_values(first << 32 | second)
    return pairs >> 32, pairs & (2**32 - 1)


@dataclass(frozen=True)
class ToxicityModel:
    """Logistic model over sorted feature hashes (`cues`): a sentence's logit is `bias` plus the matching `weights`."""

    cues: np.ndarray
    weights: np.ndarray
    bias: float

    def _logits(
        self, texts: list[str], first_doc_idx: int, offset: int
    ) -> tuple[np.ndarray, ...]:
        """Return the document index, start offset, end offset and logit of each sentence."""
        sentences = _Sentences(texts)
        sentence_idx, feature_idx = sentences.holding(self.cues)
        logits = self.bias + np.bincount(
            sentence_idx, self.weights[feature_idx], len(sentences.text)
        )
        return (
            first_doc_idx + sentences.text,
            offset + sentences.start,
            offset + sentences.end,
            logits,
        )

    def judge(self, texts: pa.Array, min_sentence_score: float) -> pa.StructArray:
        """Return each text's score and the spans of its sentences scoring at least `min_sentence_score`.

        Only the last text in a chunk can be long, so only that one is split into passages.
        """
        *short_texts, last_text = to_strings(texts)
        passages = iter_passages(last_text, _SENTENCE_END)
        parts = [self._logits([*short_texts, next(passages)[1]], 0, 0)]
        parts += [
            self._logits([passage], len(short_texts), offset)
            for offset, passage in passages
        ]
        doc_idx, starts, ends, logits = map(np.concatenate, zip(*parts))
        scores = sigmoid(logits)
        flagged = np.flatnonzero(scores >= min_sentence_score)
        spans = pa.StructArray.from_arrays(
            [starts[flagged], ends[flagged], scores[flagged]], ["start", "end", "score"]
        )
        offsets = np.searchsorted(doc_idx[flagged], np.arange(len(texts) + 1)).astype(
            np.int32
        )
        noisy_or = 0.0 - np.expm1(-_hazards(logits, doc_idx, len(texts)))
        return pa.StructArray.from_arrays(
            [noisy_or, pa.ListArray.from_arrays(offsets, spans)], ["score", "offending"]
        )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    *,
    l1: float = 0.1,
    l2: float = 0.03,
    bound: SampleBound = SampleBound(),
) -> ToxicityModel:
    """Fit a model on a sample, limited by `bound`, of the documents labelled 0 or 1 in `labels` (`doc_id`, `toxic`).

    `l1` and `l2` are the regularisation strengths. No features are learned unless both classes are present.
    """
    sample = draw_balanced_sample(docs, "toxic", bound, labels)
    texts = sample.inputs["text"]
    is_toxic = np.array(sample.labels, bool)
    features = _select_features(texts, is_toxic)

    sentence_parts = []
    feature_parts = []
    doc_parts = []
    n_sentences = 0
    for chunk in iter_chunk_slices(texts) if len(features) else ():
        sentences = _Sentences(to_strings(texts[chunk]))
        sentence_idx, feature_idx = sentences.holding(features)
        sentence_parts.append(sentence_idx + n_sentences)
        feature_parts.append(feature_idx)
        doc_parts.append(sentences.text + chunk.start)
        n_sentences += len(sentences.text)
    if not n_sentences:
        return ToxicityModel(features, np.zeros(0), -np.inf)
    weights, bias = _fit_noisy_or(
        *map(np.concatenate, (sentence_parts, feature_parts, doc_parts)),
        sample,
        l1,
        l2,
        bound.seed,
    )
    return ToxicityModel(features[weights > 0], weights[weights > 0], bias)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, min_sentence_score: float = 0.5
) -> DataFrame:
    """Add a toxicity `score` from 0 to 1 and the `offending` sentence spans (`start`, `end`, `score`) to `docs`.

    Offsets are zero-based code point positions with an exclusive end. Texts that are null or have no words score 0.
    Rows, including duplicates, are scored independently, and empty input gives empty output. Existing columns with
    the output names are overwritten. Long texts are split into passages, so memory scales with the longest sentence.
    """
    score_udf = chunked_udf(
        lambda texts: model.judge(texts, min_sentence_score),
        "score double, offending array<struct<start: bigint, end: bigint, score: double>>",
    )
    return with_struct_fields(docs, score_udf("text"), ["score", "offending"])


def _hazards(logits: np.ndarray, doc_idx: np.ndarray, n_docs: int) -> np.ndarray:
    """Return -ln P(no sentence is toxic) for each document."""
    return np.bincount(doc_idx, np.logaddexp(0.0, logits), n_docs)


def _select_features(texts: pa.Array, is_toxic: np.ndarray) -> np.ndarray:
    """Select features found in multiple toxic documents, and in significantly more than class word counts predict."""
    toxic_texts = texts.filter(pa.array(is_toxic))
    seen = [np.zeros(0, np.uint64)]
    for chunk in iter_chunk_slices(toxic_texts):
        features, counts = count_values(
            _Sentences(to_strings(toxic_texts[chunk])).cues.ravel()
        )
        seen += [features, features[counts > 1]]
    seen = np.concatenate(seen)
    seen.sort()
    candidates, _ = count_values(seen[1:][(seen[1:] == seen[:-1]) & (seen[1:] != 0)])

    doc_freq = np.zeros((2, len(candidates)))
    word_counts = np.zeros(2)
    for chunk in iter_chunk_slices(texts):
        sentences = _Sentences(to_strings(texts[chunk]))
        labels = is_toxic[chunk].astype(int)
        sentence_idx, feature_idx = sentences.holding(candidates)
        doc_idx, feature_idx = _distinct_pairs(
            sentences.text[sentence_idx], feature_idx
        )
        np.add.at(
            doc_freq.ravel(), labels[doc_idx] * len(candidates) + feature_idx, 1.0
        )
        word_counts += np.bincount(
            labels[sentences.text[sentences.sentence_of_word]], minlength=2
        )
    if not word_counts.all():
        return candidates[:0]
    expected = np.outer(word_counts / word_counts.sum(), doc_freq.sum(axis=0))
    g_statistic = 2 * np.sum(
        doc_freq * np.log(np.maximum(doc_freq, 1) / expected), axis=0
    )
    return candidates[
        (doc_freq[1] > np.maximum(expected[1], 1)) & (g_statistic >= _MIN_EVIDENCE)
    ]


def _fit_noisy_or(
    sentence_idx: np.ndarray,
    feature_idx: np.ndarray,
    doc_idx: np.ndarray,
    sample: Sample,
    l1: float,
    l2: float,
    seed: int,
) -> tuple[np.ndarray, float]:
    """Fit the feature weights and bias by maximising the penalised noisy-OR likelihood with projected Adam.

    One sentence is enough to explain a toxic document, which would leave its other features unlearned, so each
    step applies sentence dropout to toxic documents. A leak term accounts for documents whose toxic sentences
    were all dropped. Without it the bias would absorb them and inflate the scores of long benign texts.
    """
    is_toxic = np.array(sample.labels, bool)
    n_features = feature_idx.max() + 1
    rng = np.random.default_rng(seed)
    dropout_prob = _DROPOUT_RATE * is_toxic[doc_idx]
    leak = np.log1p(
        _DROPOUT_RATE * sample.weights[is_toxic].sum() / sample.weights[~is_toxic].sum()
    )
    parameters = np.append(np.full(n_features, _FIRST_WEIGHT), _FIRST_BIAS)
    weights, (moment1, moment2) = parameters[:-1], np.zeros((2, n_features + 1))
    for step in range(1, _STEPS + 1):
        keep_mask = (rng.random(len(doc_idx)) >= dropout_prob)[sentence_idx]
        logits = parameters[-1] + np.bincount(
            sentence_idx, weights[feature_idx] * keep_mask, len(doc_idx)
        )
        hazards = np.minimum(leak + _hazards(logits, doc_idx, len(is_toxic)), 50.0)
        logit_grad = (sample.weights * np.where(is_toxic, -1 / np.expm1(hazards), 1.0))[
            doc_idx
        ] * sigmoid(logits)
        weight_grad = (
            np.bincount(feature_idx, logit_grad[sentence_idx] * keep_mask, n_features)
            + l1
            + l2 * weights
        )
        gradient = np.append(
            weight_grad, logit_grad.sum() + parameters[-1] - _PRIOR_BIAS
        )
        moment1 += 0.1 * (gradient - moment1)
        moment2 += 0.05 * (gradient**2 - moment2)
        parameters -= (
            _LEARNING_RATE
            * moment1
            / (1 - 0.9**step)
            / np.sqrt(moment2 / (1 - 0.95**step) + 1e-12)
        )
        weights.clip(min=0.0, out=weights)
    return weights, float(parameters[-1])
