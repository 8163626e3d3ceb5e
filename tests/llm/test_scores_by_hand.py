"""Tests for toxicity and quality scores against character-level reference implementations.

The toxic and low-quality texts are synthetic.
"""

import itertools
import math
import re
from collections import Counter

import pytest
from xxhash import xxh64_intdigest

from chartverse.llm import quality, toxicity
from tests.llm.corpus import EDGE_CASE_ROWS, documents, labels, random_text

SHORT_EDGE_CASE_ROWS = [row for row in EDGE_CASE_ROWS if len(row[1] or "") < 1000]
WORD_BUCKETS = 2**18
BINS = 12
METADATA_BUCKETS = 4096
SPARK_HASH_SEED = 42


def splitmix64(value: int) -> int:
    value = (value + 0x9E3779B97F4A7C15) % 2**64
    value = (value ^ value >> 30) * 0xBF58476D1CE4E5B9 % 2**64
    value = (value ^ value >> 27) * 0x94D049BB133111EB % 2**64
    return value ^ value >> 31


def word_hash(word: str) -> int:
    return (
        sum(
            splitmix64(position << 21 | ord(char.lower()[0]))
            for position, char in enumerate(word)
        )
        % 2**64
    )


def cues_of(sentence: str) -> set[int]:
    """Return the hashes of a sentence's unigrams, word prefixes of 3 to 7 characters, and bigrams."""
    words = [
        "".join(chars)
        for is_word, chars in itertools.groupby(sentence, str.isalnum)
        if is_word
    ]
    prefixes = {
        2**64 - 1 - word_hash(word[:length])
        for word in words
        for length in range(3, 8)
        if len(word) >= length
    }
    bigrams = {
        (splitmix64(word_hash(first)) + word_hash(second)) % 2**64
        for first, second in itertools.pairwise(words)
    }
    return {*map(word_hash, words), *prefixes, *bigrams}


def reference_toxicity(text: str, model: toxicity.ToxicityModel) -> float:
    weights = dict(zip(model.cues.tolist(), model.weights.tolist()))
    non_toxic_prob = 1.0
    for features in filter(
        None, map(cues_of, re.split(r"[\n。！？]|[.!?…](?=\s)", text))
    ):
        non_toxic_prob *= 1 / (
            1
            + math.exp(
                model.bias + sum(weights.get(feature, 0.0) for feature in features)
            )
        )
    return 1 - non_toxic_prob


def structural_features(text: str) -> list[float]:
    words = [*map(word_hash, text.split())]
    lines = [line for line in text.split("\n") if line]
    n_words = max(len(words), 1)
    n_lines = max(len(lines), 1)
    n_word_chars = len("".join(text.split()))
    predicates = str.isalpha, str.isupper, str.isdigit, ".,;:?'\"()-".__contains__
    letters, capitals, digits, punctuation = (
        sum(map(predicate, text)) for predicate in predicates
    )
    symbols = max(n_word_chars - letters - digits - punctuation, 0)
    return [
        math.log2(n_words) / 16,
        n_word_chars / n_words / 16,
        math.log2(1 + n_words / n_lines) / 12,
        letters / (len(text) + 1),
        *(
            math.sqrt(count / (len(text) + 1))
            for count in (capitals, digits, punctuation, symbols)
        ),
        len({word >> 46 for word in words}) / n_words,
        sum(first == second for first, second in itertools.pairwise(words)) / n_words,
        len(set(lines)) / n_lines,
    ]


def reference_quality(
    text: str, source: str | None, model: quality.QualityModel
) -> float:
    """Compute the factorisation machine score by explicitly summing all pairwise feature interactions."""
    counts = Counter(word_hash(word) >> 46 for word in text.split())
    x = {
        bucket: math.sqrt(count / counts.total()) for bucket, count in counts.items()
    } | {WORD_BUCKETS: 0.5}
    first_bin = WORD_BUCKETS + 1
    for statistic in structural_features(text):
        lower_bin, upper_weight = divmod(min(statistic, 0.9999) * BINS, 1)
        x |= {
            first_bin + int(lower_bin): (1 - upper_weight) / 2,
            first_bin + int(lower_bin) + 1: upper_weight / 2,
        }
        first_bin += BINS + 1
    source_hash = (
        SPARK_HASH_SEED
        if source is None
        else xxh64_intdigest(source.encode(), SPARK_HASH_SEED)
    )
    x[first_bin + source_hash % METADATA_BUCKETS] = 0.5

    w = model.parameters[:, 0]
    v = model.parameters[:, 1:]
    logit = sum(float(w[i]) * x[i] for i in x)
    logit += sum(
        float(v[i] @ v[j]) * x[i] * x[j] for i, j in itertools.combinations(x, 2)
    )
    return 1 / (1 + math.exp(-logit))


def test_toxicity_is_noisy_or_of_sentence_scores(spark):
    endings = [
        "you Zorxish quuzy!",
        "",
        "zorx… 42 zorx。fine",
        "",
        "",
        "a.b is\nno end",
    ]
    rows = [
        (n, f"{random_text(n, 27)} {endings[n % 6]} {random_text(900 + n, 9)}")
        for n in range(100, 220)
    ]
    docs = documents(spark, [*rows, *SHORT_EDGE_CASE_ROWS])
    model = toxicity.fit_toxicity(
        docs, labels(spark, [(n, int(n % 6 in (0, 2))) for n, _ in rows[:100]])
    )
    scored = toxicity.score_toxicity(docs, model).collect()
    expected = [reference_toxicity(row.text or "", model) for row in scored]
    assert [row.score for row in scored] == pytest.approx(expected, rel=1e-6)
    assert min(expected) == 0 and max(expected) > 0.5


def test_quality_matches_reference_factorisation_machine(spark):
    spam = ["", "\nBUY buy BUY $$$ 100%\n\nclick (here)\nclick (here)"]
    rows = [
        (
            n,
            random_text(n, 5 + n % 30) + spam[n % 2],
            None,
            ["web", "books", None][n % 3],
        )
        for n in range(100, 160)
    ]
    docs = documents(spark, [*rows, *SHORT_EDGE_CASE_ROWS])
    model = quality.fit_quality(
        docs,
        labels(spark, [(n, 1 - n % 2) for n in range(100, 150)]),
        metadata=["source"],
    )
    scored = quality.score_quality(docs, model).collect()
    expected = [reference_quality(row.text or "", row.source, model) for row in scored]
    assert [row.score for row in scored] == pytest.approx(expected, rel=1e-4)
    assert min(expected) < 0.1 and max(expected) > 0.9
