"""Tests for collocation mining against a brute-force phrase count in plain Python. All texts are synthetic."""

import logging
import random
import re
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from chartverse.llm import jobs, word_stream
from chartverse.llm.collocations import association_score, mine_collocations
from tests.llm.corpus import EDGE_CASE_ROWS, documents, with_conflicting_columns
from tests.support import assert_same_rows, reference_sql_result


def brute_force(
    rows, top_k=2000, min_count=100, max_words=5, cover_percent=100
) -> list[tuple]:
    counts_by_lang = defaultdict(Counter)
    for _, text, lang, *_ in rows:
        for segment in re.split(
            r"[.,;:!?\x0A-\x0D]",
            re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
        ):
            words = tuple(re.findall(r"[^\x20\x09]+", segment))
            phrases = (
                words[i : i + size]
                for size in range(1, max_words + 1)
                for i in range(len(words) - size + 1)
            )
            counts_by_lang["und" if lang is None else lang].update(phrases)
    result = []
    for lang, counts in counts_by_lang.items():
        n_words = sum(count for words, count in counts.items() if len(words) == 1)
        candidates = {
            words: count
            for words, count in counts.items()
            if len(words) > 1 and count >= min_count
        }
        covered = {
            words[start:end]
            for words, count in candidates.items()
            for start in range(len(words))
            for end in range(start + 2, len(words) + 1)
            if end - start < len(words)
            and 100 * count >= cover_percent * counts[words[start:end]]
        }
        ranked = []
        for words in candidates.keys() - covered:
            count = counts[words]
            score, k = min(
                (1000 * count * n_words // (counts[words[:k]] * counts[words[k:]]), k)
                for k in range(1, len(words))
            )
            ranked.append(
                (
                    " ".join(words),
                    count,
                    counts[words[:k]],
                    counts[words[k:]],
                    n_words,
                    score,
                )
            )
        ranked.sort(key=lambda row: (-row[-1], -row[1], row[0].encode()))
        result += [(lang, rank, *row) for rank, row in enumerate(ranked[:top_k], 1)]
    return result


def rows_with_idioms(seed: int) -> list[tuple]:
    """Generate rows that mix common words with idioms, some of which begin or end with a common word."""
    rng = random.Random(seed)
    common_words = ["the", "Of", "É", "é", "a\xa0b", "🎵", "\uffff", "la"]
    idioms = [
        " ".join(
            rng.choice([f"w{idiom_id}x{pos}", rng.choice(common_words)])
            for pos in range(rng.randint(2, 7))
        )
        for idiom_id in range(25)
    ]
    parts = [*common_words * 8, *idioms, "la la la", *".,;:!?\n\v\f\r\t"]
    return [
        (n, " ".join(rng.choices(parts, k=60)), rng.choice(["en", "", None, "und"]))
        for n in range(90)
    ]


@pytest.mark.parametrize(
    "limits",
    [
        {"top_k": 7, "min_count": 4},
        {"top_k": 500, "min_count": 3, "max_words": 3, "cover_percent": 60},
    ],
)
def test_collocations_match_brute_force(spark, limits):
    rows = rows_with_idioms(limits["top_k"])
    assert_same_rows(
        mine_collocations(documents(spark, rows), **limits), brute_force(rows, **limits)
    )


def test_matches_brute_force_with_small_batches_and_no_broadcast_joins(spark, at_scale):
    rows = rows_with_idioms(1)[:30]
    limits = {"top_k": 30, "min_count": 8, "max_words": 2}
    assert_same_rows(
        mine_collocations(documents(spark, rows), max_batch=70, **limits),
        brute_force(rows, **limits),
    )


def test_prunes_common_words_but_not_tied_bounds(spark, caplog):
    rng = random.Random(0)
    filler = " ".join(f"common{rng.randrange(9)}" for _ in range(3000))
    # These phrases tie on score. The one that sorts first has the highest first-word ID.
    tied = ". ".join(["a p", "b q", "c r", "a\x01 s"] * 5)
    rows = [(1, filler, "en"), (2, tied, "en")]
    limits = {"top_k": 1, "min_count": 5}
    with caplog.at_level(logging.INFO, "chartverse.llm.collocations"):
        result = mine_collocations(
            documents(spark, rows), max_batch=3, **limits
        ).collect()
    assert_same_rows(result, brute_force(rows, **limits))
    assert result[0].phrase == "a\x01 s"
    n_frequent = len(brute_force(rows, min_count=5))
    assert sum(record.args[0] for record in caplog.records) <= 13 < n_frequent / 20


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (10, "on and " * 400_000, None),
        (11, "so it goes on, and it goes. " * 160_000, "en"),
    ]
    limits = {"top_k": 50, "min_count": 2, "max_words": 3}
    assert_same_rows(
        mine_collocations(with_conflicting_columns(documents(spark, rows)), **limits),
        brute_force(rows, **limits),
    )


def test_splits_long_text_into_small_blocks_at_segment_boundaries():
    text = b"so it goes on, and it goes. " * 160_000
    blocks = pa.Table.from_batches(
        word_stream._encode_blocks([pa.record_batch({"lang": ["en"], "text": [text]})])
    )
    sizes = blocks["n"].to_pylist()
    assert sum(sizes) == 7 * 160_000 > 10 * max(sizes) and {
        size % 7 for size in sizes
    } <= {0, 3, 4}


@pytest.mark.parametrize(
    "rows", [[], [(1, None, None), (2, " .", "en"), (3, "too rare", "en")]]
)
def test_returns_no_rows_without_frequent_phrases(spark, rows):
    result = mine_collocations(documents(spark, rows))
    assert (
        result.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
        and result.isEmpty()
    )


def test_scores_are_exact_beyond_64_bits(spark):
    cases = [
        (10**16 - 1, 10**17 - 1, 10**16, 10**17 - 1),
        (3**33, 9 * 10**16 + 7, 3**33 + 1, 7**19),
    ]
    cases.append((100, 10**15, 101, 103))
    scores = (
        spark.range(1)
        .select(*(association_score(*map(lit, case)) for case in cases))
        .first()
    )
    assert list(scores) == [
        1000 * count * n_words // (left * right)
        for count, n_words, left, right in cases
    ]


def test_job_matches_reference_sql(spark, corpus_dir):
    columns, expected = reference_sql_result("phrase_collocations", corpus_dir)
    result = jobs.phrase_collocations(spark, corpus_dir)
    assert (
        result.columns == columns
        and {dtype for _, dtype in result.dtypes} == {"string", "bigint"}
        and expected
    )
    assert_same_rows(result, expected)
