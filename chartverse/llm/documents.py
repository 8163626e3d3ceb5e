"""Input table readers and document transformations shared by several operators."""

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import bool_or, coalesce, col, count, crc32, lit

from chartverse.operators.sizing import measure
from chartverse.scratch import materialize
from chartverse.session import parallelism
from chartverse.sources import filesystem

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
LABELS_SCHEMA = "doc_id bigint, quality int, toxic int"
PAGES_SCHEMA = "page_id bigint, url string, html string"

# ASCII whitespace, for use inside a regex character class.
WHITESPACE = r"\x20\x09-\x0D"

_FOLDS = 5
_MIN_BYTES_PER_CORE = 4 * 2**20
_MAX_BROADCAST_IDS = 1_000_000


def _read_texts(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a Parquet text table, repartitioning it if it is too small for file splits to use all cores."""
    df = spark.read.schema(schema).parquet(path)
    n_cores = parallelism(spark)
    return (
        df.repartition(n_cores)
        if filesystem.stored_bytes(spark, path) < n_cores * _MIN_BYTES_PER_CORE
        else df
    )


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the `documents` table."""
    return _read_texts(spark, f"{data_dir}/documents.parquet", DOCUMENTS_SCHEMA)


def read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the `pages` table of raw web pages."""
    return _read_texts(spark, f"{data_dir}/pages.parquet", PAGES_SCHEMA)


def read_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read `vec_id` and `embedding` from the `embeddings` table, preserving the stored precision."""
    return spark.read.parquet(f"{data_dir}/embeddings.parquet").select(
        "vec_id", "embedding"
    )


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the `labels` table, which holds 0/1 quality and toxicity labels for a subset of documents."""
    return spark.read.schema(LABELS_SCHEMA).parquet(f"{data_dir}/labels.parquet")


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by an empty string."""
    return coalesce("text", lit(""))


def is_held_out() -> Column:
    """Return whether a document is in the 20% holdout set. Documents with a null `doc_id` are always held out."""
    return coalesce(
        crc32(col("doc_id").cast("string").cast("binary")) % _FOLDS == 0, lit(True)
    )


def with_struct_fields(
    df: DataFrame, struct_col: Column, field_names: Sequence[str], keep: str = "*"
) -> DataFrame:
    """Select the `keep` columns and the given fields of `struct_col`, overwriting columns of the same name."""
    temp_col = f"result_{uuid.uuid4().hex}"
    with_struct = df.select(keep, struct_col.alias(temp_col))
    return with_struct.withColumns(
        {name: col(temp_col)[name] for name in field_names}
    ).drop(temp_col)


def filter_by_ids(docs: DataFrame, ids: DataFrame, how: str = "left_semi") -> DataFrame:
    """Semi- or anti-join on `doc_id`. Up to a million IDs are broadcast to avoid shuffling document text."""
    sized_ids = measure(ids.select("doc_id"))
    if not sized_ids.n_rows:
        return docs if how == "left_anti" else docs.limit(0)
    lookup = (
        sized_ids.hinted()
        if sized_ids.n_rows <= _MAX_BROADCAST_IDS
        else sized_ids.frame
    ).toDF("listed_id")
    return docs.join(lookup, docs["doc_id"] == lookup["listed_id"], how)


def apply_dedup_decisions(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Filter `docs` using per-row deduplication `decisions` (`doc_id`, `kept`).

    A duplicated `doc_id` is retained if any of its rows was kept, with one row per distinct text.
    Rows with a null `doc_id` are always retained.
    """
    per_id = decisions.groupBy("doc_id").agg(
        bool_or("kept").alias("kept"), count("*").alias("n_rows")
    )
    affected_ids = materialize(per_id.filter(~col("kept") | (col("n_rows") > 1)))
    deduplicated = filter_by_ids(docs, affected_ids.filter("kept")).dropDuplicates(
        ["doc_id", "text"]
    )
    return filter_by_ids(docs, affected_ids, "left_anti").union(deduplicated)
