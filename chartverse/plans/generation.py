"""Generate lyrics from prompts with the count-based next-token model.

Each job fits the model on all songs unless `model_dir` points to a saved model. Topics and their labels are read
from the input directory unless `topics_dir` points to another directory containing `topic_terms` and `topic_labels`.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from chartverse.functions.seeded import DEFAULT_SEED
from chartverse.operators import generation, steering
from chartverse.operators.generation import TEXT_LENGTH
from chartverse.operators.language import NextTokenModel
from chartverse.operators.long_context import CONTEXT_LENGTH
from chartverse.operators.sizing import Sized
from chartverse.operators.topics import steer_weights, topic_weights
from chartverse.plans.language import load_or_fit_model, fit_on_all_songs, read_model
from chartverse.plans.words import word_index
from chartverse.scratch import new_folder
from chartverse.session import run_concurrently
from chartverse.sources.tables import read_table, write_table

__all__ = [
    "generate_long_context",
    "generate_plain",
    "generate_songs",
    "generate_steered",
    "generate_substituted",
    "steered_next_tokens",
]


def _model(spark: SparkSession, data_dir: str, model_dir: str) -> NextTokenModel:
    return (
        read_model(spark, model_dir) if model_dir else fit_on_all_songs(spark, data_dir)
    )


def stored_steering(vocabulary: Sized, topics_dir: str) -> steering.Steering:
    """Build steering weights from the stored topics and their manually assigned labels."""
    spark = vocabulary.frame.sparkSession
    terms = read_table(spark, topics_dir, "topic_terms")
    labels = read_table(spark, topics_dir, "topic_labels")
    return steering.topic_steering(vocabulary, steer_weights(terms), labels)


def compose_songs(
    model: NextTokenModel,
    topic_steering: steering.Steering,
    prompts: DataFrame,
    index: Sized,
    length: int,
    seed: int,
) -> DataFrame:
    """Generate steered text per prompt, substitute words and split it into `songs`, keeping the sampling `log_prob`."""
    texts = generation.generate(model, topic_steering, prompts, length, seed)
    return generation.split_generated(
        generation.substitute_words(texts, index, seed=seed)
    )


def unknown_labels(prompts: DataFrame, labels: DataFrame) -> DataFrame:
    """Return each requested `topic_label` that is missing from `labels`, with its prompt count as `n_prompts`."""
    requested_labels = (
        prompts.dropna(subset="topic_label")
        .groupBy("topic_label")
        .agg(count("*").alias("n_prompts"))
    )
    return requested_labels.join(labels, "topic_label", "left_anti")


def steered_next_tokens(
    spark: SparkSession,
    data_dir: str,
    *,
    model_dir: str = "",
    topics_dir: str = "",
    k: int = 10,
) -> DataFrame:
    """Predict the top `k` next tokens for each prompt, conditioned on its topic."""
    model = _model(spark, data_dir, model_dir)
    prompts = read_table(spark, data_dir, "prompts")
    return steering.predict_top_k_tokens(
        model, stored_steering(model.tokens, topics_dir or data_dir), prompts, k
    )


def generate_plain(
    spark: SparkSession,
    data_dir: str,
    *,
    model_dir: str = "",
    length: int = TEXT_LENGTH,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Generate text for each prompt by sampling from the next-token model without steering."""
    model = _model(spark, data_dir, model_dir)
    prompts = read_table(spark, data_dir, "prompts")
    texts = generation.generate(
        model, steering.no_steering(model.tokens), prompts, length, seed
    )
    return texts.drop("topic_label", "steered")


def generate_steered(
    spark: SparkSession,
    data_dir: str,
    *,
    model_dir: str = "",
    topics_dir: str = "",
    length: int = TEXT_LENGTH,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Generate text for each prompt, biasing sampling toward the terms of the requested topic."""
    model = _model(spark, data_dir, model_dir)
    prompts = read_table(spark, data_dir, "prompts")
    return generation.generate(
        model,
        stored_steering(model.tokens, topics_dir or data_dir),
        prompts,
        length,
        seed,
    )


def generate_substituted(
    spark: SparkSession,
    data_dir: str,
    *,
    model_dir: str = "",
    length: int = TEXT_LENGTH,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Generate text for each prompt and diversify its vocabulary by random nearest-neighbour word substitution."""
    texts, index = run_concurrently(
        spark,
        lambda: generate_plain(
            spark, data_dir, model_dir=model_dir, length=length, seed=seed
        ),
        lambda: word_index(spark, data_dir),
    )
    return generation.substitute_words(texts, index, seed=seed).drop("log_prob")


def generate_long_context(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    context_length: int = CONTEXT_LENGTH,
    model_dir: str = "",
    topics_dir: str = "",
    length: int = TEXT_LENGTH,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Generate topic-steered text for each prompt using a multi-token context, and write it to `texts`.

    The model is loaded from `model_dir` (default: `<out_dir>/model`). It is fitted and saved only if it does not exist.
    """
    out_dir = out_dir or new_folder(spark, "generate_long_context")
    prompts = read_table(spark, data_dir, "prompts")
    model = load_or_fit_model(
        spark, data_dir, model_dir or f"{out_dir}/model", context_length
    )
    texts = generation.generate(
        model,
        stored_steering(model.tokens, topics_dir or data_dir),
        prompts,
        length,
        seed,
    )
    return write_table(texts, f"{out_dir}/texts")


def generate_songs(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    model_dir: str = "",
    topics_dir: str = "",
    length: int = TEXT_LENGTH,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Generate topic-steered text for each prompt, substitute words, split it into songs and write them to `songs`.

    Requested labels with no matching topic are written to `unknown_labels`. Tokens that can never be sampled
    under a labelled topic are written to `unweighted_tokens`.
    """
    out_dir, topics_dir = (
        out_dir or new_folder(spark, "generate_songs"),
        topics_dir or data_dir,
    )
    prompts = read_table(spark, data_dir, "prompts")
    model, index = run_concurrently(
        spark,
        lambda: _model(spark, data_dir, model_dir),
        lambda: word_index(spark, data_dir),
    )

    def write_songs() -> DataFrame:
        songs = compose_songs(
            model,
            stored_steering(model.tokens, topics_dir),
            prompts,
            index,
            length,
            seed,
        )
        return write_table(songs.drop("log_prob"), f"{out_dir}/songs")

    def write_reports() -> None:
        terms = read_table(spark, topics_dir, "topic_terms")
        labels = read_table(spark, topics_dir, "topic_labels")
        write_table(unknown_labels(prompts, labels), f"{out_dir}/unknown_labels")
        unweighted = topic_weights(terms, model.tokens, labels).filter(
            ~col("has_weight")
        )
        write_table(
            unweighted.select("topic_label", "token"), f"{out_dir}/unweighted_tokens"
        )

    return run_concurrently(spark, write_songs, write_reports)[0]
