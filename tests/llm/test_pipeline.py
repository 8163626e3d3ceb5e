"""Tests for the corpus pipeline: per-stage filtering and resuming after an interruption."""

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    random_text,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import assert_same_rows, data_files, stopped_before


def test_each_stage_drops_expected_documents_and_keeps_clean_ones(spark, tmp_path):
    clean_rows = [
        (n, random_text(n, 900), "en" if n % 5 else None, "ab"[n % 2], None)
        for n in range(100, 180)
    ]
    duplicate = (200, random_text(100, 900).replace(" ", "", 5), "en")
    near_duplicate = (201, random_text(101, 890), "en")
    edge_cases = [row for row in EDGE_CASE_ROWS if row[2] != "de"]
    docs, dropped_ids = (
        with_conflicting_columns(
            documents(spark, [*clean_rows, duplicate, near_duplicate, *edge_cases])
        ),
        {},
    )
    for name, stage in corpus_pipeline.STAGES[:-1]:
        input_ids = [row.doc_id for row in docs.select("doc_id").collect()]
        stage(spark, docs, "unused").write.parquet(f"{tmp_path}/{name}")
        columns, docs = docs.columns, spark.read.parquet(f"{tmp_path}/{name}")
        output_ids = [row.doc_id for row in docs.select("doc_id").collect()]
        dropped_ids[name] = {
            doc_id
            for doc_id in input_ids
            if output_ids.count(doc_id) < input_ids.count(doc_id)
        }
        assert docs.columns == columns
    assert dropped_ids.pop("mix_sources") and len(set(output_ids)) < len(output_ids)
    assert dropped_ids == {
        "language_id": {1, 2, 3, 4, None},
        "exact_dedup": {8, 200},
        "near_dedup": {201},
    }
    tokens = corpus_pipeline.tokenised(spark, docs, "unused")
    assert_same_rows(
        tokens.select("doc_id", "round_trip"), [(doc_id, True) for doc_id in output_ids]
    )


def test_interrupted_run_resumes_after_last_completed_stage(
    spark, sample_dir, tmp_path
):
    with stopped_before("mix_sources"):
        corpus_pipeline.run(spark, sample_dir, str(tmp_path))
    files_before = data_files(tmp_path)
    rows = corpus_pipeline.run(spark, sample_dir, str(tmp_path)).collect()
    assert len(rows) > 100 and all(
        row.round_trip and row.n_tokens == len(row.token_ids) for row in rows
    )
    assert {
        file.parent.name.split("-")[0] for file in data_files(tmp_path) - files_before
    } == {"mix_sources", "bpe_encode"}


def test_empty_input_returns_no_rows_and_rerun_rejects_changed_input(
    spark, sample_dir, tmp_path
):
    docs = pq.read_table(f"{sample_dir}/documents.parquet")
    assert (
        corpus_pipeline.run(
            spark, write_corpus(tmp_path, documents=docs[:0]), f"{tmp_path}/out"
        ).collect()
        == []
    )
    with pytest.raises(ValueError, match="input_files"):
        corpus_pipeline.run(
            spark, write_corpus(tmp_path, documents=docs), f"{tmp_path}/out"
        )


def test_language_filter_on_unlabelled_corpus_drops_only_texts_without_letters(spark):
    filtered_df = corpus_pipeline.known_languages(
        spark, documents(spark, [(1, "é"), (2, "42"), (3, None)]), "unused"
    )
    assert [row.doc_id for row in filtered_df.collect()] == [1]
