"""Tests for the toxicity, quality and language classifiers: held-out accuracy, model formulas and edge cases.

All toxic and low-quality text is synthetic.
"""

import itertools
import random
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from chartverse.llm import characters, jobs, language_id, near_dedup, quality, toxicity
from chartverse.llm.training import SampleBound, draw_balanced_sample
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    labels,
    random_text,
    stored_column,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import assert_same_rows


def is_held_out(doc_id: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


@pytest.mark.parametrize(
    "job, table, label, prediction, least_recall",
    [
        (jobs.toxicity_scores, "labels", "toxic", "predicted", 0.6),
        (jobs.quality_scores, "labels", "quality", "predicted", 0.8),
        (jobs.document_languages, "documents", "lang", "lang_pred", 0.95),
    ],
)
def test_predicts_held_out_labels_without_leakage(
    spark, corpus_dir, tmp_path, job, table, label, prediction, least_recall
):
    rows = job(spark, corpus_dir, model_dir=f"{tmp_path}/model").collect()
    true_labels = stored_column(corpus_dir, table, label)
    assert sorted(row.doc_id for row in rows) == sorted(
        stored_column(corpus_dir, "documents", "text")
    )
    assert all(
        row.held_out == is_held_out(row.doc_id) and 0 <= row.score <= 1 for row in rows
    )
    held_out_pairs = [
        (true_labels[row.doc_id], row[prediction])
        for row in rows
        if row.held_out and row.doc_id in true_labels
    ]
    assert np.mean([y_true == y_pred for y_true, y_pred in held_out_pairs]) >= 0.95
    for value in set(true_labels.values()):
        assert (
            np.mean(
                [
                    y_pred == value
                    for y_true, y_pred in held_out_pairs
                    if y_true == value
                ]
            )
            >= least_recall
        )

    tables = {
        name: pq.read_table(f"{corpus_dir}/{name}.parquet")[::-1]
        for name in ("documents", "labels")
    }
    unlabelled_dir = write_corpus(
        tmp_path, documents=tables["documents"].drop(["lang", "source"])
    )
    assert_same_rows(job(spark, unlabelled_dir, model_dir=f"{tmp_path}/model"), rows)
    with pytest.raises(ValueError, match="max_rows"):
        job(spark, corpus_dir, model_dir=f"{tmp_path}/model", sample_rows=9)
    label_table = tables[table]
    corrupted_labels = pc.if_else(
        [*map(is_held_out, label_table["doc_id"].to_pylist())],
        label_table[label][0],
        label_table[label],
    )
    tables[table] = label_table.set_column(
        label_table.column_names.index(label), label, corrupted_labels
    )
    assert_same_rows(job(spark, write_corpus(tmp_path, **tables)), rows)


def test_balanced_sample_respects_limits_and_includes_rare_classes(spark):
    rows = [(n, random_text(n, 10), "rare" if n < 5 else "common") for n in range(300)]
    docs = documents(
        spark,
        [
            *rows,
            *[(300, "copy", "common")] * 200,
            (301, LONG_TEXT, "rare"),
            (302, "unlabelled"),
        ],
    )
    sample = draw_balanced_sample(
        docs, "lang", SampleBound(max_rows=40, max_bytes=100_000)
    )
    assert 25 < len(sample.labels) <= 40 and Counter(sample.labels)["rare"] == 5
    assert sample.weights[
        np.array(sample.labels) == "rare"
    ].sum() / sample.weights.sum() == pytest.approx(6 / 302)
    examples = set(zip(sample.inputs["text"].to_pylist(), sample.labels))
    assert examples <= {("copy", "common"), *(row[1:] for row in rows)}
    assert (
        900
        < len(
            "".join(
                draw_balanced_sample(docs, "lang", SampleBound(max_bytes=1000))
                .inputs["text"]
                .to_pylist()
            )
        )
        <= 1000
    )


def test_locates_toxic_sentences_from_document_level_labels(spark):
    def make_insult(seed: int) -> str:
        return f"{random_text(seed, 3)} {['zorx', 'Quuzy'][seed % 2]} {random_text(seed + 1, 2)}!"

    rows = [
        (
            n,
            f"{random_text(n, 45)} {make_insult(1000 + n) * (n % 3 == 0)} {random_text(500 + n, 30)}",
        )
        for n in range(100, 250)
    ]
    label_rows = [
        *((n, int(n % 3 == 0)) for n, _ in rows),
        (1, 1),
        (2, 0),
        (8, None),
        (8, 0),
        (8, 0),
        (None, 1),
    ]
    model = toxicity.fit_toxicity(
        with_conflicting_columns(documents(spark, [*rows, *EDGE_CASE_ROWS])),
        labels(spark, label_rows),
    )

    insults = {20: [make_insult(0), make_insult(1)], 21: [make_insult(2)]}
    unseen = [
        (
            20,
            f"🎵 İ {random_text(7, 18)} {make_insult(0)}\n{random_text(8, 9)} {make_insult(1)}",
        ),
        (21, f"{LONG_TEXT}. {make_insult(2)}"),
    ]
    scored = toxicity.score_toxicity(
        with_conflicting_columns(documents(spark, [*unseen, *EDGE_CASE_ROWS])),
        model,
        0.0,
    ).collect()
    assert len(scored) == len(EDGE_CASE_ROWS) + 2
    for row in scored:
        assert row.score == pytest.approx(
            1 - np.prod([1 - sentence.score for sentence in row.offending]), abs=1e-9
        )
        flagged = [
            row.text[start:end] for start, end, score in row.offending if score >= 0.5
        ]
        assert flagged == insults.get(row.doc_id, []) and (row.score >= 0.5) == bool(
            flagged
        )
    assert {row.score for row in scored if row.doc_id in (1, 2, 3)} == {0.0}


def test_quality_logit_matches_pairwise_sum_and_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    weights = rng.normal(size=(6, 4))
    x = rng.random((3, 6))
    is_good = np.array([True, False, True])

    def logits(params: np.ndarray) -> np.ndarray:
        return np.array(
            [
                quality.QualityModel(params, ()).logit(np.arange(6), values)
                for values in x
            ]
        )

    def loss(params: np.ndarray) -> float:
        return np.logaddexp(0, np.where(is_good, -1, 1) * logits(params)).sum()

    interactions = sum(
        weights[i, 1:] @ weights[j, 1:] * x[:, i] * x[:, j]
        for i, j in itertools.combinations(range(6), 2)
    )
    assert logits(weights) == pytest.approx(x @ weights[:, 0] + interactions)
    numerical_gradient = [
        (loss(weights + delta) - loss(weights - delta)) / 2e-6
        for delta in 1e-6 * np.eye(24).reshape(24, 6, 4)
    ]
    assert quality._gradient(weights, x, is_good, np.ones(3)).ravel() == pytest.approx(
        numerical_gradient, abs=1e-6
    )


def test_quality_model_learns_interactions_between_structure_and_metadata(spark):
    # Uppercase is high quality for "signs" and low quality for "letters", which no linear model can express.
    def make_document(n: int) -> tuple:
        return (
            n,
            random_text(n, 30).upper() if n % 2 else random_text(n, 30),
            None,
            "signs" if n % 4 > 1 else "letters",
            n,
        )

    labels_df = labels(
        spark,
        [
            *((n, int(n % 4 in (0, 3))) for n in range(100, 400)),
            (1, 0),
            (8, None),
            (None, 1),
        ],
    )
    docs = with_conflicting_columns(
        documents(spark, [*map(make_document, range(100, 440)), *EDGE_CASE_ROWS])
    )
    scored = quality.score_quality(
        docs, quality.fit_quality(docs, labels_df, metadata=["source", "n_chars"])
    ).collect()
    assert len(scored) == 340 + len(EDGE_CASE_ROWS) and all(
        0 <= row.score <= 1 for row in scored
    )
    assert all(
        (row.score > 0.5) == (row.doc_id % 4 in (0, 3))
        for row in scored
        if (row.doc_id or 0) >= 400
    )
    assert len({row.score for row in scored if row.doc_id == 8}) == 1


def test_language_id_model_is_sparse_and_calibrated(spark, monkeypatch):
    # Two of the languages are indistinguishable, so a calibrated score for either is 0.5.
    alphabets = {"en": "abcdefghijklmnop", "ru": "абвгдежзик", "twin": "абвгдежзик"}
    rows = [
        (n, random_text(n, 12, alphabets[lang]), lang)
        for n, lang in zip(range(100, 1000), itertools.cycle(alphabets))
    ]
    model = language_id.fit_language_id(
        with_conflicting_columns(documents(spark, [*rows[90:], *EDGE_CASE_ROWS])),
        l1=0.1,
    )
    assert (
        1 < np.count_nonzero(np.diff(model.offsets)) < len(model.offsets) / 10
        and model.weights.all()
    )

    docs = with_conflicting_columns(documents(spark, [*rows[:90], *EDGE_CASE_ROWS]))
    predictions = language_id.identify_languages(docs, model).collect()
    assert_same_rows(
        ((row.doc_id, row.score) for row in predictions if row.lang_pred == "und"),
        [(n, 0.0) for n in (1, 2, 3, 4, None)],
    )
    unseen = [row for row in predictions if (row.doc_id or 0) >= 100]
    assert all((row.lang_pred == "en") == (row.lang == "en") for row in unseen)
    assert np.mean([row.score for row in unseen if row.lang == "en"]) > 0.9
    assert np.mean([row.score for row in unseen if row.lang != "en"]) < 0.7
    filtered_df = language_id.filter_by_language(docs, model, ["en"], min_score=0.8)
    assert filtered_df.columns == docs.columns
    assert_same_rows(
        filtered_df.select("doc_id"),
        [row[:1] for row in predictions if row.lang_pred == "en" and row.score >= 0.8],
    )
    unbatched_scores = [
        model.predict(pa.array([row.text], pa.string()))[0]["score"].as_py()
        for row in predictions
    ]
    assert unbatched_scores == pytest.approx(
        [row.score for row in predictions], rel=1e-5
    )
    texts = pa.array([row.text for row in predictions], pa.string())
    table_logits = model.logits(texts)
    monkeypatch.setattr(language_id, "_MAX_TABLE_WIDTH", 0)
    assert model.logits(texts) == pytest.approx(table_logits, abs=1e-4)


def test_learns_over_a_thousand_languages_with_a_small_model(spark):
    def make_alphabet(language: int) -> str:
        return "".join(
            map(chr, random.Random(language).sample(range(0x4E00, 0x5600), 3))
        )

    rows = [
        (n, random_text(n, 8, make_alphabet(n % 1400)), f"l{n % 1400}")
        for n in range(4 * 1400)
    ]
    model = language_id.fit_language_id(documents(spark, rows[1400:]))
    predictions = language_id.identify_languages(
        documents(spark, rows[:1400]), model
    ).collect()
    assert (
        np.mean([row.lang_pred == row.lang for row in predictions]) > 0.99
        and model.weights.nbytes < 2**21
    )


def test_ftrl_optimizer_matches_published_per_coordinate_update():
    rng = np.random.default_rng(0)
    supports = [[0, 1, 2], [1, 3], [0, 2, 3]]
    l1 = 0.3
    l2 = 0.1
    optimizer = language_id._FtrlOptimizer([*map(np.array, supports)], l1, l2)
    z = Counter()
    n = Counter()

    def compute_weight(coord: tuple[int, int]) -> float:
        return (
            (abs(z[coord]) > l1)
            * (np.sign(z[coord]) * l1 - z[coord])
            / ((1 + n[coord] ** 0.5) / 2.0 + l2)
        )

    for _ in range(20):
        x = rng.random((5, 4), np.float32)
        y_true = rng.integers(3, size=5)
        optimizer.step(np.arange(4), x, y_true, np.arange(3))
        exp_logits = np.exp(
            x
            @ [
                [compute_weight((bucket, language)) for language in range(3)]
                for bucket in range(4)
            ]
        )
        for language, bucket in (
            (i, bucket) for i, support in enumerate(supports) for bucket in support
        ):
            errors = exp_logits[:, language] / exp_logits.sum(axis=1) - (
                y_true == language
            )
            coord, gradient = (bucket, language), x[:, bucket] @ errors
            z[coord] += gradient - (
                (n[coord] + gradient**2) ** 0.5 - n[coord] ** 0.5
            ) / 2.0 * compute_weight(coord)
            n[coord] += gradient**2
    offsets, language_indices, weights = optimizer.sparse_weights()
    actual = dict(
        zip(
            zip(
                np.repeat(np.arange(len(offsets) - 1), np.diff(offsets)),
                language_indices,
            ),
            weights,
        )
    )
    assert actual == pytest.approx(
        {coord: compute_weight(coord) for coord in list(z) if compute_weight(coord)},
        abs=1e-4,
    )


@pytest.mark.parametrize("window", [4, 5, 1000])
def test_ngram_counts_match_reference_for_any_window_size(monkeypatch, window):
    monkeypatch.setattr(language_id, "_WINDOW", window)
    texts = ["", "ab", "Été, ÉTÉ ici", "banana 42 ban"]
    for text, (_, counts) in zip(
        texts, language_id._ngram_counts(pa.array(texts)), strict=True
    ):
        padded = "".join(
            char.lower() if char.isalpha() else " " for char in f"   {text}   "
        )
        expected = Counter(
            padded[end - size : end]
            for end in range(4, len(padded) + 1)
            for size in range(1, 5)
        )
        assert sorted(counts) == sorted(expected.values())


def test_chunking_long_texts_preserves_results_and_bounds_memory(monkeypatch):
    features = np.unique(toxicity._Sentences([LONG_TEXT[:900]]).cues)[1::3]
    model = toxicity.ToxicityModel(features, np.full(len(features), 2.0), -14.0)

    def process_texts(texts: pa.Array) -> list:
        shingle_sums = [
            shingles.sum() for shingles in near_dedup.build_shingle_sets(texts, 3)
        ]
        ngram_totals = [counts.sum() for _, counts in language_id._ngram_counts(texts)]
        vectors = quality._build_feature_vectors(
            texts, pa.array([[]] * len(texts), pa.list_(pa.int32()))
        )
        return [
            model.judge(texts, 0.01).to_pylist(),
            shingle_sums,
            ngram_totals,
            [dict(zip(*vector)) for vector in vectors],
        ]

    large_batch = pa.array(["short", LONG_TEXT * 20])
    tracemalloc.start()
    process_texts(large_batch)
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak_bytes < 16 * large_batch.nbytes

    texts = pa.array(
        [
            None,
            "a b",
            LONG_TEXT[:5000].replace(". ", "!\n ", 20) + " la" * 50 + " " * 99 + "la",
        ]
    )
    unchunked = process_texts(texts)
    monkeypatch.setattr(characters, "CHUNK_BYTES", 30)
    assert process_texts(texts) == unchunked and unchunked[0][-1]["offending"]


def test_models_trained_on_empty_input_score_every_row(spark):
    empty_docs = documents(spark, [])
    empty_labels = labels(spark, [])
    docs = documents(spark, [(1, "some words"), (2, None)])
    cases = [
        (toxicity.score_toxicity, toxicity.fit_toxicity(empty_docs, empty_labels), 0.0),
        (quality.score_quality, quality.fit_quality(empty_docs, empty_labels), 0.5),
        (language_id.identify_languages, language_id.fit_language_id(empty_docs), 0.0),
    ]
    for score_fn, model, expected in cases:
        assert [row.score for row in score_fn(docs, model).collect()] == pytest.approx(
            [expected] * 2, abs=0.01
        )
        assert score_fn(empty_docs, model).collect() == []
