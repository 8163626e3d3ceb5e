"""Streaming job that generates lyrics from incoming prompts."""

from pyspark.sql import DataFrame, SparkSession

from chartverse.functions.seeded import DEFAULT_SEED
from chartverse.operators.generation import TEXT_LENGTH
from chartverse.operators.steering import topic_steering
from chartverse.operators.topics import topic_weights
from chartverse.plans.generation import compose_songs, unknown_labels
from chartverse.plans.language import load_or_fit_model
from chartverse.plans.words import word_index
from chartverse.scratch import new_folder
from chartverse.sources.stores import AppendTable, Progress
from chartverse.sources.tables import SCHEMAS, read_table
from chartverse.streaming.ingest import FILES_PER_BATCH, ingest_incremental

__all__ = ["stream_prompt_songs"]

_SONG_SCHEMA = (
    f"{SCHEMAS['prompts']}, steered boolean, drawn_tokens array<string>, generated_text string, "
    "songs array<string>, log_prob double"
)


def stream_prompt_songs(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
    length: int = TEXT_LENGTH,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Generate lyrics for each incoming prompt and append them to `songs` exactly once.

    The first run saves the `model` and `steering_weights`, which all later runs reuse. Each prompt's output
    is independent of other prompts. Unrecognized topic labels are recorded per batch in `unknown_labels`.
    """
    out_dir = out_dir or new_folder(spark, "stream_prompt_songs")
    progress = Progress(spark, out_dir)
    progress.require_same(length=length, seed=seed)
    model = load_or_fit_model(spark, data_dir, f"{out_dir}/model")
    index = word_index(spark, data_dir)

    def build_steering_weights() -> DataFrame:
        terms = read_table(spark, data_dir, "topic_terms")
        topic_labels = read_table(spark, data_dir, "topic_labels")
        return topic_weights(terms, model.tokens, topic_labels)

    weights = progress.table("steering_weights", build_steering_weights)
    labels = weights.select("topic_label", "topic_id").distinct()
    steering = topic_steering(
        model.tokens,
        weights.select("topic_id", "token", "steer_weight").distinct(),
        labels,
    )
    songs = AppendTable(spark, f"{out_dir}/songs", _SONG_SCHEMA)
    unknown_labels_table = AppendTable(
        spark, f"{out_dir}/unknown_labels", "topic_label string, n_prompts bigint"
    )

    def process_batch(prompts: DataFrame, batch_id: int) -> None:
        unknown_labels_table.append(unknown_labels(prompts, labels), batch_id)
        songs.append(
            compose_songs(model, steering, prompts, index, length, seed), batch_id
        )

    ingest_incremental(
        spark, data_dir, "prompts", out_dir, process_batch, files_per_batch
    )
    return songs.read()
