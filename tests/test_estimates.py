"""Tests for frequency sketches against exact counts, and POS tag prediction against held-out tags."""

import random
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, floor, format_string

from chartverse.operators.heavy_hitters import HeavyHitters
from chartverse.operators.vocabulary import frequent_words, word_counts
from chartverse.plans import content, words
from tests.support import assert_same_rows, reference_sql_rows, table_rows, write_tables


@pytest.fixture(params=["corpus_dir", "awkward_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def check_top_words(top_words_df, counts: dict[str, int], k: int, error: float) -> None:
    rows = sorted(top_words_df.collect())
    tolerance = error * sum(counts.values())
    cutoff = sorted(counts.values())[-k]
    assert [row.word_rank for row in rows] == list(range(1, k + 1))
    assert rows == sorted(rows, key=lambda row: (-row.approx_n, row.word))
    assert all(
        abs(row.approx_n - counts[row.word]) <= tolerance
        and counts[row.word] >= cutoff - 2 * tolerance
        for row in rows
    )
    assert {word for word, n in counts.items() if n > cutoff + 2 * tolerance} <= {
        row.word for row in rows
    }


def test_approx_top_vocabulary_is_within_error_bound(spark, data_dir):
    counts = {
        word: n for word, n, *_ in reference_sql_rows("corpus_vocabulary", data_dir)
    }
    check_top_words(words.approx_top_vocabulary(spark, data_dir), counts, 1000, 5e-5)


@pytest.mark.parametrize("k", [5, 400])
def test_top_words_when_partition_vocabulary_exceeds_sketch_capacity(spark, k):
    common_word_id = floor(1 / ((col("id") % 997 + 1) / 997))
    prepared_df = spark.range(60_000, numPartitions=6).select(
        format_string("c%d rare%d", common_word_id, "id").alias("prepped")
    )
    check_top_words(
        frequent_words(prepared_df, k, error=0.002),
        dict(word_counts(prepared_df).collect()),
        k,
        0.002,
    )


def test_predicted_tags_beat_majority_baseline_on_held_out_words(spark, sample_dir):
    lexicon = dict(table_rows(sample_dir, "pos_lexicon"))
    rows = content.pos_tag_guesser(spark, sample_dir).collect()
    tokens = lexicon.keys() | {
        word for word, *_ in reference_sql_rows("corpus_vocabulary", sample_dir)
    }
    assert_same_rows(
        (row[:2] for row in rows), [(token, lexicon.get(token)) for token in tokens]
    )
    assert {row.guessed_tag for row in rows} <= set(lexicon.values())
    n_correct = sum(row.guessed_tag == row.known_tag for row in rows)
    assert n_correct - max(Counter(lexicon.values()).values()) >= 0.2 * len(lexicon)


def test_tag_prediction_has_no_label_leakage(spark, tmp_path):
    rng = random.Random(4)
    lexicon = {
        "".join(rng.choices("abcdefghijklmnop", k=4)): rng.choice("WXYZ")
        for _ in range(2000)
    }
    data_dir = write_tables(tmp_path, pos_lexicon=lexicon.items(), stored_lyrics=[])
    rows = content.pos_tag_guesser(spark, data_dir).collect()
    assert sum(row.guessed_tag == row.known_tag for row in rows) / len(rows) < 0.3


def test_single_word_lexicon_tags_every_word(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, pos_lexicon=[("go", "VB")], stored_lyrics=[("song", "🎵")]
    )
    assert_same_rows(
        content.pos_tag_guesser(spark, data_dir),
        [("go", "VB", "VB"), ("🎵", None, "VB")],
    )


@given(
    st.lists(st.lists(st.text("abc", max_size=3)), min_size=1),
    st.integers(1, 9),
    st.randoms(),
)
@settings(deadline=None)
def test_sketch_size_and_error_bounds_hold_for_any_merge_order(
    partitions, capacity, rng
):
    sketches = [
        HeavyHitters.of(pa.array(partition, pa.string()), capacity)
        for partition in partitions
    ]
    while len(sketches) > 1:
        sketches.append(
            sketches.pop(rng.randrange(len(sketches))).merged(sketches.pop())
        )
    (sketch,), counts = sketches, Counter(sum(partitions, []))
    approx_counts = dict(
        zip(*sketch.counters.select(["word", "n"]).to_pydict().values())
    )
    assert (
        len(approx_counts) == min(capacity, len(counts))
        and (capacity + 1) * sketch.shortfall <= counts.total()
    )
    assert all(
        0 <= n - approx_counts.get(word, 0) <= sketch.shortfall
        for word, n in counts.items()
    )
