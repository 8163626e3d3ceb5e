"""Build a deduplicated, source-mixed and tokenised training corpus from raw documents.

Each stage consumes the full output of the previous one. All stages but the last preserve the input
columns, including any extra ones, and every stage returns an empty table for empty input.
"""

import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size

from chartverse.llm.bpe import round_trip
from chartverse.llm.documents import (
    apply_dedup_decisions,
    read_documents,
    text_or_empty,
)
from chartverse.llm.exact_dedup import DigestIndex
from chartverse.llm.jobs import SOURCE_WEIGHTS, resolve_vocabulary
from chartverse.llm.language_id import fit_language_id, filter_by_language
from chartverse.llm.mixing import cyclic_weights, mix_sources
from chartverse.llm.near_dedup import near_duplicates
from chartverse.scratch import new_folder
from chartverse.sources.filesystem import fingerprint
from chartverse.sources.stores import Progress


def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a language ID model on the labelled documents and keep texts likely to be in one of its languages.

    Null texts and texts with no letters are dropped. A null `lang` does not exclude a row, and duplicate rows
    are kept or dropped together. If no document has a language label, every text containing a letter is kept.
    """
    model = fit_language_id(docs)
    return (
        filter_by_language(docs, model)
        if model.languages
        else docs.filter(col("text").rlike(r"\p{L}"))
    )


def without_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping the longest and breaking ties by smallest `doc_id`.

    Null and blank texts count as duplicates of each other. Duplicate rows collapse to one; null `doc_id` rows are kept.
    """
    with DigestIndex(spark, new_folder(spark, "digest-index")) as index:
        return apply_dedup_decisions(docs, index.add(docs))


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest `doc_id` in each near-duplicate cluster (five-word shingles, similarity threshold 0.8).

    Texts with no words and rows with a null `doc_id` are kept. Duplicate rows collapse to one.
    """
    return apply_dedup_decisions(docs, near_duplicates(docs))


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents (up to three copies) to match source weights that cycle through 5, 2, 1.

    Copies keep their `doc_id`. The null source sorts last, texts with no words are dropped, and duplicates each count.
    """
    return mix_sources(docs, cyclic_weights(docs, SOURCE_WEIGHTS)).documents()


def tokenised(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode every row, including duplicates, as `token_ids` (empty for null text) and flag whether it round-trips."""
    return round_trip(docs, resolve_vocabulary()).select(
        "doc_id",
        "lang",
        "source",
        size("token_ids").cast("bigint").alias("n_tokens"),
        "token_ids",
        (col("decoded") == text_or_empty()).alias("round_trip"),
    )


STAGES = [
    ("language_id", known_languages),
    ("exact_dedup", without_copies),
    ("near_dedup", without_near_copies),
    ("mix_sources", mixed_sources),
    ("bpe_encode", tokenised),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, checkpointing each stage's output under `out_dir`.

    A rerun with the same directories resumes after the last completed stage, provided the input is unchanged.
    """
    progress = Progress(spark, out_dir or new_folder(spark, "corpus"))
    progress.require_same(
        input=sf_dir, input_files=fingerprint(spark, f"{sf_dir}/documents.parquet")
    )
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = progress.table(name, functools.partial(stage, spark, docs, sf_dir))
    return docs
