"""Tests for higher-order n-gram models, checked against a count-based Python reference."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from chartverse.operators import paged_walking, parcels, walking
from chartverse.operators.steering import NO_CONTEXT
from chartverse.plans import generation, language
from chartverse.session import MAX_BROADCAST_BYTES, MIN_SLICE_ROWS
from chartverse.sources import paged
from chartverse.sources.context_files import ContextFiles
from tests.support import (
    assert_same_rows,
    data_files,
    executed_plans,
    settings,
    token_rows,
    write_tables,
)

TOKENS = ["rain", "and", "wind", "road", "dust", "<e>"]
WEIGHTS = {"rain": 4.0, "and": 1.0, "wind": 9.0, "<e>": 1.0}
PHRASES = [["rain", "and", "wind"], ["road", "and", None, "dust"], ["<e>"]]
# The last generated song is long enough to be split into multiple blocks.
SONG_TOKENS = {
    f"song {i}": sum(random.Random(i).choices(PHRASES, k=n_phrases), [])
    for i, n_phrases in enumerate([*range(1, 20), 3500])
} | {"blank": [None], "single": ["dust"]}
PROMPTS = [
    (n, [None, "Rain", *TOKENS][n % 8], [None, "weather", "unknown"][n % 3])
    for n in range(24)
]


class CountBasedReferenceModel:
    def __init__(self, songs: list[list[str]]):
        self.counts = defaultdict(Counter)
        for song in songs:
            for end, token in enumerate(song):
                for start in range(max(end - 5, 0), end + 1):
                    self.counts[tuple(song[start:end])][token] += 1

    def chances(self, context: list[str], length: int) -> np.ndarray:
        length = min(length, len(context))
        counts = np.array(
            [
                self.counts[tuple(context[len(context) - length :])][token]
                for token in TOKENS
            ]
        )
        if not length:
            return (counts + 1) / (counts + 1).sum()
        lower_order_probs = self.chances(context, length - 1)
        if length == 1:
            return (
                0.9 * counts / counts.sum() + 0.1 * lower_order_probs
                if counts.any()
                else lower_order_probs
            )
        return (counts + len(TOKENS) * lower_order_probs) / (counts.sum() + len(TOKENS))


def sung(song_id: str) -> list[str]:
    return [token for token in SONG_TOKENS[song_id] if token]


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("phrases"),
        song_tokens=token_rows(SONG_TOKENS),
        stored_lyrics=[(song_id, "") for song_id in SONG_TOKENS],
        prompts=PROMPTS,
        topic_terms=[(0, term, weight) for term, weight in WEIGHTS.items()],
        topic_labels=[("weather", 0)],
    )


@pytest.mark.parametrize("longest", [0, 5])
def test_evaluates_every_context_length_with_model_fitted_on_training_split(
    spark, data_dir, tmp_path, longest
):
    rows = language.long_context_train_eval(
        spark, data_dir, str(tmp_path), context_length=longest
    ).collect()
    splits = {row.song_id: row.split_name for row in rows}
    model = CountBasedReferenceModel(
        [sung(song) for song in SONG_TOKENS if splits[song] == "train"]
    )
    expected = []
    split_losses = {}
    for song_id, song in zip(SONG_TOKENS, map(sung, SONG_TOKENS)):
        for length in range(longest + 1):
            losses = [
                -np.log(
                    model.chances(song[max(end - 5, 0) : end], length)[
                        TOKENS.index(song[end])
                    ]
                )
                for end in range(1, len(song))
            ]
            expected.append(
                (
                    song_id,
                    length,
                    splits[song_id],
                    len(losses),
                    np.mean(losses) if losses else None,
                )
            )
            split_losses.setdefault((splits[song_id], length), []).extend(losses)
    assert_same_rows(rows, expected)
    mean_losses = [
        (*key, len(losses), np.mean(losses)) for key, losses in split_losses.items()
    ]
    assert_same_rows(spark.read.parquet(f"{tmp_path}/split_losses"), mean_losses)


def test_generation_matches_saved_model_with_and_without_broadcast(
    spark, data_dir, tmp_path
):
    rows = generation.generate_long_context(spark, data_dir, str(tmp_path)).collect()
    model = CountBasedReferenceModel([*map(sung, SONG_TOKENS)])
    observed = Counter()
    expected = defaultdict(float)
    assert sorted(row[:3] for row in rows) == PROMPTS
    for row in rows:
        assert (
            row.steered == (row.topic_label == "weather")
            and len(row.drawn_tokens) == 1000
        )
        steering_weights = np.sqrt(
            [WEIGHTS.get(token, 0.0) if row.steered else 1.0 for token in TOKENS]
        )
        text = [row.start_token] * (row.start_token is not None)
        log_prob = 0.0
        for token in row.drawn_tokens:
            weighted_probs = model.chances(text, 3) * steering_weights
            log_prob += np.log(
                weighted_probs[TOKENS.index(token)] / weighted_probs.sum()
            )
            expected[row.steered, *text[-3:]] += weighted_probs / weighted_probs.sum()
            observed[row.steered, *text[-3:], token] += 1
            text.append(token)
        assert row.log_prob == pytest.approx(
            log_prob, rel=1e-9
        ) and row.generated_text == " ".join(text)
    for context_key, counts in expected.items():
        assert (
            np.abs([observed[*context_key, token] for token in TOKENS] - counts)
            <= 5 * np.sqrt(counts) + 3
        ).all()

    model_files = data_files(tmp_path / "model")
    with settings(spark, {MAX_BROADCAST_BYTES: "1000"}), executed_plans(spark) as plans:
        assert_same_rows(
            generation.generate_long_context(spark, data_dir, str(tmp_path)), rows
        )
    assert any("context-index" in plan for plan in plans)
    assert data_files(tmp_path / "model") == model_files and not any(
        "song_tokens.parquet" in plan for plan in plans
    )
    with pytest.raises(ValueError, match="context_length"):
        generation.generate_long_context(
            spark, data_dir, str(tmp_path), context_length=2
        )


@pytest.mark.parametrize("context_length", [0, 5])
def test_large_model_reuses_saved_index_and_query_count_is_independent_of_text_length(
    spark, data_dir, tmp_path, monkeypatch, context_length
):
    def generate(length: int) -> tuple[list, list[str]]:
        with executed_plans(spark) as plans:
            options = {
                "model_dir": f"{tmp_path}/new",
                "context_length": context_length,
                "length": length,
            }
            texts = generation.generate_long_context(
                spark, data_dir, **options
            ).collect()
        return texts, plans

    monkeypatch.setattr(paged, "PAGE_ROWS", 5)
    with settings(spark, {MAX_BROADCAST_BYTES: "700"}):
        generate(1)
        (_, baseline_plans), (paged_texts, plans) = generate(2), generate(1000)
    assert len(list(tmp_path.glob("new/index-*"))) == 1 and not any(
        "context-index" in plan for plan in plans
    )
    assert len(plans) == len(baseline_plans) < 20
    assert_same_rows(paged_texts, generate(1000)[0])


def test_index_is_decoded_once_across_tasks_regardless_of_cache_size(
    spark, data_dir, tmp_path, monkeypatch
):
    model = language.load_or_fit_model(spark, data_dir, f"{tmp_path}/model", 3)
    with settings(spark, {MIN_SLICE_ROWS: "5"}):
        table = model.context_index
    opened_files = []
    open_file = paged.PagedTable.open_file
    monkeypatch.setenv("SPARK_LOCAL_DIRS", str(tmp_path))
    monkeypatch.setattr(
        paged.PagedTable,
        "open_file",
        lambda self, n: opened_files.append(n) or open_file(self, n),
    )
    steering_weights = np.arange(6.0)
    start_ids = np.array([NO_CONTEXT, *range(6)], np.int32)
    uniforms = np.random.default_rng(0).random((7, 200))
    ids, log_prob = walking.sample_tokens(
        walking.context_levels(model.entries().to_arrow(), 6),
        steering_weights,
        start_ids,
        uniforms,
    )
    for cached_entries in (20, 10**6):
        monkeypatch.setattr(paged_walking, "_CACHED_ENTRIES", cached_entries)
        actual = paged_walking.sample_tokens_paged(
            ContextFiles(table, 3), steering_weights, start_ids, uniforms
        )
        assert actual[0].tolist() == ids.tolist() and actual[1] == pytest.approx(
            log_prob, rel=1e-12
        )
    assert sorted(opened_files) == list(range(len(table.files)))


def test_does_not_shuffle_by_context_or_suffix(spark, data_dir):
    with executed_plans(spark) as plans:
        language.long_context_train_eval(spark, data_dir)
    assert not any(
        "hashpartitioning(context#" in plan or "hashpartitioning(suffix#" in plan
        for plan in plans
    )


def test_integer_packing_is_lossless_and_compact(monkeypatch):
    monkeypatch.setattr(parcels, "_SLAB_ROWS", 5000)
    columns = np.random.default_rng(0).integers(1000, size=(4, 20_000))
    columns[:, 0] = -1, 2**63 - 1, -(2**63), 2**33
    packed = parcels.pack(columns, columns[0] % 7)
    batches = list(parcels.unpack_batches([packed], "abcd"))
    assert len(packed) == 7 and len(batches) > 1 and packed.nbytes < 8 * 20_000
    assert sorted(
        list(row.values()) for batch in batches for row in batch.to_pylist()
    ) == sorted(columns.T.tolist())
