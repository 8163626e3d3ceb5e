"""Tests for scoring and sampling with the count-based model, checked against a dense NumPy reference."""

import re
from collections import Counter, defaultdict
from functools import partial
from itertools import pairwise

import numpy as np
import pytest

from chartverse.operators.generation import estimate_task_count, substitute_words
from chartverse.plans import generation, language
from chartverse.plans.words import word_index
from chartverse.scratch import materialize
from chartverse.session import MAX_BROADCAST_BYTES
from tests.support import (
    assert_same_rows,
    reference_sql_rows,
    settings,
    stopped_before,
    table_rows,
    token_rows,
    write_tables,
)
from tests.test_search import NonZeroWordVectors


class DenseReferenceModel:
    """Plain (P) and steered (Q) next-token distributions per context, fitted on all songs or on `train_song_ids`."""

    def __init__(self, data_dir: str, train_song_ids: set[str] | None = None):
        self.ids = {
            token: token_id
            for token, _, token_id in reference_sql_rows(
                "frequency_vocabulary", data_dir
            )
        }
        self.songs = dict(reference_sql_rows("encoded_songs", data_dir))
        vocab_size = len(self.ids)
        bigram_counts = np.zeros((vocab_size + 1, vocab_size))
        unigram = np.ones(vocab_size)
        for ids in (
            np.array(ids, int)
            for song, ids in self.songs.items()
            if train_song_ids is None or song in train_song_ids
        ):
            np.add.at(unigram, ids, 1)
            np.add.at(bigram_counts, (ids[:-1], ids[1:]), 1)
        totals = bigram_counts.sum(axis=1, keepdims=True)
        unigram = unigram / unigram.sum()
        self.plain = np.where(
            totals > 0,
            0.9 * bigram_counts / np.maximum(totals, 1) + 0.1 * unigram,
            unigram,
        )
        weights = defaultdict(lambda: np.zeros(vocab_size))
        for label, _, _, token_id, weight, _ in reference_sql_rows(
            "topic_steering_weights", data_dir
        ):
            weights[label][token_id] = weight
        self.steered = {
            label: self.plain * w / (self.plain @ w)[:, None]
            for label, w in weights.items()
            if w.any()
        }


def check_texts(rows, data_dir: str) -> None:
    """Assert that texts and log-probabilities match the sampled tokens and that bigram counts fit the model."""
    model = DenseReferenceModel(data_dir)
    bigram_counts = Counter()
    assert sorted(row[:2] for row in rows) == sorted(
        row[:2] for row in table_rows(data_dir, "prompts")
    )
    assert len({tuple(row.drawn_tokens) for row in rows}) == len(rows)
    for row in rows:
        label = row.asDict().get("topic_label")
        assert row.asDict().get("steered", False) == (label in model.steered)
        assert len(row.drawn_tokens) == 1000
        assert row.generated_text == " ".join(
            [row.start_token] * (row.start_token is not None) + row.drawn_tokens
        )
        ids = [
            model.ids.get(row.start_token, -1),
            *map(model.ids.get, row.drawn_tokens),
        ]
        probabilities = model.steered.get(label, model.plain)[ids[:-1], ids[1:]]
        assert row.log_prob == pytest.approx(np.log(probabilities).sum(), rel=1e-9)
        bigram_counts.update(
            (label if label in model.steered else None, *bigram)
            for bigram in pairwise(ids)
        )
    for label, context in {key[:2] for key in bigram_counts}:
        observed = np.array(
            [bigram_counts[label, context, token] for token in range(len(model.ids))]
        )
        expected = observed.sum() * model.steered.get(label, model.plain)[context]
        assert (np.abs(observed - expected) <= 5 * np.sqrt(expected) + 3).all()


def test_plain_generation_matches_reference_distribution(spark, awkward_dir):
    check_texts(generation.generate_plain(spark, awkward_dir).collect(), awkward_dir)


def test_steered_generation_matches_topic_distributions(spark, awkward_dir):
    check_texts(generation.generate_steered(spark, awkward_dir).collect(), awkward_dir)


def test_samples_same_tokens_when_model_exceeds_broadcast_limit(spark, awkward_dir):
    expected = generation.generate_steered(spark, awkward_dir).collect()
    with settings(spark, {MAX_BROADCAST_BYTES: "0"}):
        assert_same_rows(generation.generate_steered(spark, awkward_dir), expected)


def test_substitutes_same_words_when_vectors_exceed_broadcast_limit(spark, awkward_dir):
    texts = materialize(generation.generate_plain(spark, awkward_dir, length=50))
    expected = substitute_words(
        texts, word_index(spark, awkward_dir), variance=2.0
    ).collect()
    assert all(row.varied_tokens != row.drawn_tokens for row in expected)
    with settings(spark, {MAX_BROADCAST_BYTES: "0"}):
        assert_same_rows(
            substitute_words(texts, word_index(spark, awkward_dir), variance=2.0),
            expected,
        )


def test_generates_from_single_token_vocabulary(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, song_tokens=token_rows({"song": ["la"]}), prompts=[(1, None, None)]
    )
    assert_same_rows(
        generation.generate_plain(spark, data_dir, length=2),
        [(1, None, ["la", "la"], "la la", 0.0)],
    )


def test_substitution_rate_matches_simulated_noise(spark, sample_dir):
    rows = generation.generate_substituted(spark, sample_dir).collect()
    assert_same_rows(
        (row[:3] for row in rows),
        generation.generate_plain(spark, sample_dir).drop("generated_text", "log_prob"),
    )
    vectors = NonZeroWordVectors(sample_dir)
    rng = np.random.default_rng(0)
    substitutions = [
        pair
        for row in rows
        for pair in zip(row.drawn_tokens, row.varied_tokens, strict=True)
    ]
    assert all(
        new in vectors.raw if old in vectors.raw else new == old
        for old, new in substitutions
    )
    simulated = [
        vectors.nearest(rng.normal(vectors.raw[old], 0.2**0.5)) != old
        for old, _ in substitutions
        if old in vectors.raw
    ]
    assert sum(old != new for old, new in substitutions) == pytest.approx(
        sum(simulated), abs=5 * (2 * sum(simulated)) ** 0.5
    )
    assert all(
        row.generated_text.split(" ")[-1000:] == row.varied_tokens for row in rows
    )


def test_generate_songs_substitutes_and_splits_steered_output(
    spark, awkward_dir, tmp_path
):
    rows = generation.generate_songs(spark, awkward_dir, str(tmp_path)).collect()
    assert_same_rows(
        (row[:5] for row in rows),
        generation.generate_steered(spark, awkward_dir).drop(
            "generated_text", "log_prob"
        ),
    )
    substitutions = set()
    for row in rows:
        assert row.songs == row.generated_text.split("<e>")
        # The token "only last" contains a space and must not be split.
        words = re.split(" (?!last)", row.generated_text)
        assert words[:-1000] == [row.start_token] * (row.start_token is not None)
        substitutions |= set(zip(row.drawn_tokens, words[-1000:]))
    assert {new for old, new in substitutions if old == "w4"} == {"w3"}
    assert all(
        old == new
        for old, new in substitutions
        if old in ("<l>", "<s>", "<e>", "w2", "w19")
    )

    assert {
        row.topic_label
        for row in spark.read.parquet(f"{tmp_path}/unknown_labels").collect()
    } == {"Roads"}
    unweighted = [
        row[:2]
        for row in reference_sql_rows("topic_steering_weights", awkward_dir)
        if not row[-1]
    ]
    assert_same_rows(spark.read.parquet(f"{tmp_path}/unweighted_tokens"), unweighted)


def test_evaluation_uses_model_fitted_on_training_split_only(
    spark, awkward_dir, tmp_path
):
    rows = language.next_token_train_eval(spark, awkward_dir, str(tmp_path)).collect()
    splits = {row.song_id: row.split_name for row in rows}
    model = DenseReferenceModel(
        awkward_dir, {song for song, name in splits.items() if name == "train"}
    )
    song_losses = {
        song: -np.log(model.plain[ids[:-1], ids[1:]])
        for song, ids in model.songs.items()
    }
    assert_same_rows(
        rows,
        [
            (song, splits[song], len(losses), losses.mean() if len(losses) else None)
            for song, losses in song_losses.items()
        ],
    )
    split_losses = {
        name: np.concatenate(
            [song_losses[song] for song in splits if splits[song] == name]
        )
        for name in ("train", "test")
    }
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/split_losses"),
        [(name, len(losses), losses.mean()) for name, losses in split_losses.items()],
    )


def test_saved_model_generates_without_training_data(spark, tmp_path):
    songs_dir = write_tables(
        tmp_path / "songs", song_tokens=token_rows({"song": ["la", "di", "<e>", "la"]})
    )
    language.write_model(
        language.fit_on_all_songs(spark, songs_dir, mix_weight=1 - 1e-12),
        f"{tmp_path}/model",
    )
    data_dir = write_tables(
        tmp_path,
        prompts=[(1, "la", None)],
        topic_terms=[],
        topic_labels=[],
        word_vectors=[],
    )
    row = generation.generate_songs(
        spark, data_dir, model_dir=f"{tmp_path}/model", length=299
    ).first()
    assert row.songs == ["la di ", *[" la di "] * 99, ""]


def test_all_generators_accept_saved_model_and_topics(spark, tmp_path):
    songs_dir = write_tables(
        tmp_path / "songs", song_tokens=token_rows({"song": ["la", "di", "la"]})
    )
    language.write_model(
        language.fit_on_all_songs(spark, songs_dir, mix_weight=1 - 1e-12),
        f"{tmp_path}/model",
    )
    labels = [(f"label {i}", i % 2) for i in range(10_500)]
    topics_dir = write_tables(
        tmp_path / "topics",
        topic_terms=[(0, "la", 1.0), (1, "di", 1.0)],
        topic_labels=labels,
    )
    data_dir = write_tables(
        tmp_path,
        prompts=[(1, "la", "label 10498"), (2, "la", "label 10499")],
        word_vectors=[],
    )
    plain_options = {"model_dir": f"{tmp_path}/model"}
    steered_options = {"model_dir": f"{tmp_path}/model", "topics_dir": topics_dir}

    for job in (generation.generate_plain, generation.generate_substituted):
        assert_same_rows(
            job(spark, data_dir, length=2, **plain_options).select("generated_text"),
            [("la di la",)] * 2,
        )
    with pytest.raises(ValueError, match="context_length of 1"):
        generation.generate_long_context(spark, data_dir, **steered_options)
    generate_from_bigrams = partial(generation.generate_long_context, context_length=1)
    for job in (
        generation.generate_steered,
        generate_from_bigrams,
        generation.generate_songs,
    ):
        texts = job(spark, data_dir, length=2, **steered_options).select(
            "generated_text"
        )
        assert_same_rows(texts, [("la la la",), ("la di di",)])
    top_tokens = generation.steered_next_tokens(spark, data_dir, **steered_options)
    assert_same_rows(top_tokens, [(1, 1, True, "la", 1.0), (2, 1, True, "di", 1.0)])


def test_tuning_resumes_from_last_checkpoint(spark, awkward_dir, tmp_path):
    with stopped_before("step-8"):
        language.smoothing_weight_fit(spark, awkward_dir, str(tmp_path))
    checkpoint_mtimes = {
        path: path.stat().st_mtime_ns for path in tmp_path.rglob("step-*.json")
    }
    history = language.smoothing_weight_fit(spark, awkward_dir, str(tmp_path)).collect()
    assert len(checkpoint_mtimes) == 8 and checkpoint_mtimes == {
        path: path.stat().st_mtime_ns for path in checkpoint_mtimes
    }
    assert_same_rows(history, reference_sql_rows("smoothing_weight_fit", awkward_dir))
    assert all(
        current.loss <= previous.loss + 1e-12 for previous, current in pairwise(history)
    )
    with pytest.raises(ValueError, match="was begun with"):
        language.smoothing_weight_fit(spark, "elsewhere", str(tmp_path))


@pytest.mark.parametrize("n_prompts", [40_000, 240_000])
def test_prompts_per_task_are_bounded(spark, n_prompts):
    assert n_prompts / estimate_task_count(spark.range(n_prompts), 1000) <= 500
