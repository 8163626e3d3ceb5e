"""Small test corpora. All texts are synthetic."""

import random
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from chartverse.llm.documents import DOCUMENTS_SCHEMA, LABELS_SCHEMA
from chartverse.sources.tables import small_table

# Output and intermediate column names used by the operators, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "anchors certain chance component copies copy cutoff decoded digest doc draw expected fingerprint found group "
    "inputs keep_id kept key label lang_pred listed_id load metadata n n_bytes n_rows node offending packed position "
    "preference range rank Score secrets set_digest shard signature signed size source_key taken target token_ids "
    "weight a.b"
).split()


def random_text(seed: int, n_words: int, letters: str = "abcdefghijklmnop") -> str:
    """Generate `n_words` random words grouped into sentences."""
    rng = random.Random(seed)
    words = ("".join(rng.choices(letters, k=rng.randint(2, 7))) for _ in range(n_words))
    return " ".join(word + "." * (index % 9 == 8) for index, word in enumerate(words))


LONG_TEXT = random_text(0, 60_000)

# Nulls in every column, blank and long texts, duplicate texts, a duplicate row, and one ID with two texts.
EDGE_CASE_ROWS = [
    (1, None, "en", "web", None),
    (2, "", None, "web", 0),
    (3, " \t\r\n\v\f", "en", None, 6),
    (4, "123 ?!", "en", "", 6),
    (5, LONG_TEXT, "en", "web", len(LONG_TEXT)),
    (7, "Tied text here", "en", "web", 14),
    (6, "Tied text here", "de", "books", 14),
    (8, random_text(1, 40), "en", "web", -1),
    (8, random_text(1, 40), "en", "web", -1),
    (9, "one id", "en", "web", 6),
    (9, "two texts", "en", "web", 9),
    (-(2**63), "Straße İ 🎵 漢字\xa0x\0y z", "de", "books", 19),
    (None, "Tied text here", None, None, None),
    (None, None, None, None, None),
]


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a documents DataFrame with up to two partitions, padding short rows with nulls."""
    return small_table(
        spark, [(*row, *[None] * (5 - len(row))) for row in rows], DOCUMENTS_SCHEMA
    ).coalesce(2)


def labels(
    spark: SparkSession, values: Iterable[tuple[int | None, int | None]]
) -> DataFrame:
    """Create a labels DataFrame from `(doc_id, value)` pairs, using the value for both label columns."""
    return small_table(
        spark, [(doc_id, value, value) for doc_id, value in values], LABELS_SCHEMA
    ).coalesce(1)


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    """Add a string column to `docs` for each name in `CONFLICTING_COLUMNS`."""
    return docs.select("*", *(lit("extra").alias(name) for name in CONFLICTING_COLUMNS))


def stored_column(data_dir: str, table_name: str, column: str) -> dict:
    """Read one column of an input table into a dict keyed by `doc_id`, without using Spark."""
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return dict(zip(table["doc_id"].to_pylist(), table[column].to_pylist()))


def write_corpus(folder: Path, **tables: pa.Table) -> str:
    """Write each table to `folder` as a Parquet file and return the directory path."""
    for name, table in tables.items():
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)
