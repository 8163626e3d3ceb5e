"""Input table schemas and Parquet I/O helpers. Each input is a file or directory named `<table>.parquet`."""

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

SCHEMAS = {
    "chart_pages": "page_id bigint, chart_id bigint, chart_date date, fetched_at timestamp_ntz, html string",
    "chart_files": "file_path string, chart_id bigint, modified_at timestamp_ntz, csv_text string",
    "chart_entries": (
        "chart_id bigint, chart_date date, chart_rank int, song string, artist string, "
        "loaded_at timestamp_ntz"
    ),
    "artist_tags": "artist_strip string, gender string, sheet_decade int, is_override boolean",
    "lyric_hits": "hit_id bigint, title string, artist string, raw_text string, fetched_at timestamp_ntz",
    "stored_lyrics": "song_id string, lyrics string",
    "song_tokens": (
        "song_id string, song_decade int, song_year int, gender string, artist_strip string, "
        "title string, token_num int, token string"
    ),
    "prompts": "prompt_id bigint, start_token string, topic_label string",
    "word_vectors": "word string, vector array<float>",
    "pos_lexicon": "token string, pos_tag string",
    "topic_terms": "topic_id bigint, term string, weight double",
    "topic_labels": "topic_label string, topic_id bigint",
}


class SchemaMismatch(ValueError):
    """Raised when an input table is missing a declared column or stores it with a different type."""


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def table_path(data_dir: str, name: str) -> str:
    """Return the path of an input table under `data_dir`."""
    return f"{data_dir}/{name}.parquet"


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int
) -> DataFrame:
    """Read an input table as a file stream with its declared schema."""
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    # Copied files can have any modification time and must not be skipped as too old.
    reader = reader.option("maxFileAge", "36500d")
    # The file stream source rejects a single-file path but accepts a glob that matches one.
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")


def check_schema(spark: SparkSession, data_dir: str, name: str) -> None:
    """Validate the stored table against its declared schema. A missing column would otherwise be read as null."""
    actual_types = dict(spark.read.parquet(table_path(data_dir, name)).dtypes)
    expected_types = {
        field.name: field.dataType.simpleString()
        for field in StructType.fromDDL(SCHEMAS[name])
    }
    mismatches = [
        f"{column} should be {dtype} but is {actual_types.get(column, 'missing')}"
        for column, dtype in expected_types.items()
        if actual_types.get(column) not in (dtype, dtype.removesuffix("_ntz"))
    ]
    if mismatches:
        raise SchemaMismatch(f"{name}: {'; '.join(mismatches)}")


def write_table(
    frame: DataFrame, path: str, partition_by: str | None = None
) -> DataFrame:
    """Overwrite the Parquet table at `path` and read it back, truncating the lineage for downstream steps."""
    frame.write.parquet(path, mode="overwrite", partitionBy=partition_by)
    return (
        frame.sparkSession.read.schema(frame.schema)
        .parquet(path)
        .select(*frame.columns)
    )


def small_table(
    spark: SparkSession, rows: list[tuple], schema: StructType | str
) -> DataFrame:
    """Create a small, possibly empty DataFrame as a local relation, which needs no Spark task to read."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    columns = {
        name: [row[index] for row in rows] for index, name in enumerate(schema.names)
    }
    return spark.createDataFrame(pa.table(columns), schema)
