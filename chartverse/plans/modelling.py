"""Run the end-to-end modelling pipeline, from collected lyrics to generated songs, as one resumable job."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from chartverse.functions.seeded import DEFAULT_SEED
from chartverse.operators.generation import TEXT_LENGTH
from chartverse.operators.joins import skew_safe_join
from chartverse.operators.lda import MAX_ITERATIONS, N_TOPICS, TOLERANCE
from chartverse.operators.sequences import collect_in_order
from chartverse.operators.sizing import measure, measure_stored
from chartverse.operators.topics import transfer_labels
from chartverse.plans import generation, language, topics, words
from chartverse.scratch import new_folder
from chartverse.session import run_concurrently
from chartverse.sources.filesystem import fingerprint
from chartverse.sources.stores import Progress
from chartverse.sources.tables import check_schema, read_table, table_path, write_table

__all__ = ["lyrics_to_songs_run"]

INPUTS = (
    "chart_entries",
    "artist_tags",
    "stored_lyrics",
    "word_vectors",
    "topic_terms",
    "topic_labels",
    "prompts",
)


def lyrics_to_songs_run(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    n_topics: int = N_TOPICS,
    max_iterations: int = MAX_ITERATIONS,
    tolerance: float = TOLERANCE,
    length: int = TEXT_LENGTH,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Tokenize the collected lyrics, fit a `model` and `topics` on them, and generate `songs` for each prompt.

    Each stored topic label is transferred to the most similar new topic to avoid manual relabelling.
    The `model` and `topics` directories can be passed to the generation jobs as `model_dir` and `topics_dir`.
    A restart resumes at the first incomplete stage, and fails if any input file has changed.
    """
    out_dir = out_dir or new_folder(spark, "lyrics_to_songs_run")
    run_concurrently(
        spark, *(partial(check_schema, spark, data_dir, name) for name in INPUTS)
    )
    lda_params = {
        "n_topics": n_topics,
        "max_iterations": max_iterations,
        "tolerance": tolerance,
        "seed": seed,
    }
    progress = Progress(spark, f"{out_dir}/_progress")
    topics_dir = f"{out_dir}/topics"
    input_fingerprint = fingerprint(
        spark, *(table_path(data_dir, name) for name in INPUTS)
    )
    progress.require_same(
        input=data_dir, input_files=input_fingerprint, length=length, **lda_params
    )

    def build_tokens() -> None:
        words.song_tokens_build(spark, data_dir, out_dir)

    def fit_model() -> None:
        language.write_model(
            language.fit_on_all_songs(spark, out_dir), f"{out_dir}/model"
        )

    def fit_topics() -> None:
        fitted_terms = topics.topic_model_build(
            spark, out_dir, topics_dir, **lda_params
        )
        labels = read_table(spark, data_dir, "topic_labels")
        stored_terms = read_table(spark, data_dir, "topic_terms")
        write_table(
            transfer_labels(labels, stored_terms, fitted_terms),
            table_path(topics_dir, "topic_labels"),
        )

    def write_songs() -> None:
        model = language.read_model(spark, f"{out_dir}/model")
        prompts = read_table(spark, data_dir, "prompts")
        topic_steering = generation.stored_steering(model.tokens, topics_dir)
        index = words.word_index(spark, data_dir)
        write_table(
            generation.compose_songs(
                model, topic_steering, prompts, index, length, seed
            ),
            f"{out_dir}/songs",
        )

    for stages in ([build_tokens], [fit_model, fit_topics], [write_songs]):
        run_concurrently(
            spark, *(partial(progress.once, stage.__name__, stage) for stage in stages)
        )
    return _with_topics(spark.read.parquet(f"{out_dir}/songs"), topics_dir)


def _with_topics(songs: DataFrame, topics_dir: str) -> DataFrame:
    """Add the `topic_id` and `label_cosine` for each song's label, and its term distribution as `topic_shares`."""
    reader = songs.sparkSession.read
    labels, terms = (
        reader.parquet(table_path(topics_dir, name))
        for name in ("topic_labels", "topic_terms")
    )
    shares = terms.groupBy("topic_id").agg(
        collect_in_order("share", "term").alias("topic_shares")
    )
    labelled_songs = skew_safe_join(
        songs, measure_stored(labels), ["topic_label"], "left"
    )
    return skew_safe_join(labelled_songs, measure(shares), ["topic_id"], "left").select(
        *songs.drop("log_prob").columns,
        "topic_id",
        "label_cosine",
        "topic_shares",
        "log_prob",
    )
