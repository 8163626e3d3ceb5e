"""Fit, tune and evaluate the count-based next-token model."""

import uuid
from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, get, lit, sequence, try_divide

from chartverse.functions.seeded import DEFAULT_SEED
from chartverse.operators import language, long_context, sequences, training
from chartverse.operators.language import MIX_WEIGHT, NextTokenModel
from chartverse.operators.sizing import Sized, measure_stored
from chartverse.plans.tokens import encoded_blocks
from chartverse.plans.training import split_songs
from chartverse.scratch import materialize, new_folder
from chartverse.session import run_concurrently
from chartverse.sources import filesystem
from chartverse.sources.stores import Progress
from chartverse.sources.tables import small_table, write_table

__all__ = [
    "batch_losses",
    "held_out_decade_loss",
    "long_context_train_eval",
    "next_token_model",
    "next_token_train_eval",
    "smoothing_weight_fit",
    "two_token_context_counts",
]

_STORED_TOKENS_SCHEMA = "token_id int, token string, unigram double, context_n bigint, mix_weight double, context_length int, index string"


def fit_on_all_songs(
    spark: SparkSession, data_dir: str, mix_weight: float = MIX_WEIGHT
) -> NextTokenModel:
    """Fit the next-token model with no songs held out."""
    vocab, blocks = encoded_blocks(spark, data_dir)
    return language.fit_next_token(blocks, vocab, mix_weight)


def write_model(model: NextTokenModel, path: str) -> None:
    """Save a next-token model to the directory `path`, with a context index if the model is too large to broadcast."""
    index_name = "" if model.entries().is_small else f"index-{uuid.uuid4().hex}"
    if index_name:
        model.write_index(f"{path}/{index_name}")
    settings = {
        "mix_weight": float(model.mix_weight),
        "context_length": model.context_length,
        "index": index_name,
    }
    tokens = model.tokens.frame.withColumns(
        {name: lit(value) for name, value in settings.items()}
    )
    tables = {"tokens": tokens, "pairs": model.pairs.frame} | (
        {"longer": model.longer.frame} if model.longer else {}
    )
    write_tasks = (
        partial(write_table, df, f"{path}/{name}") for name, df in tables.items()
    )
    run_concurrently(tokens.sparkSession, *write_tasks)


def read_model(spark: SparkSession, path: str) -> NextTokenModel:
    """Load a model saved by `write_model`."""
    defaults = {"mix_weight": MIX_WEIGHT, "context_length": 1, "index": ""}
    setting_exprs = {
        name: f"coalesce(max({name}), {default!r})"
        for name, default in defaults.items()
    }
    tokens, pairs = run_concurrently(
        spark,
        lambda: measure_stored(
            spark.read.schema(_STORED_TOKENS_SCHEMA).parquet(f"{path}/tokens"),
            **setting_exprs,
        ),
        lambda: measure_stored(spark.read.parquet(f"{path}/pairs")),
    )
    mix_weight, context_length, index_name = map(tokens.metrics.get, defaults)
    longer_contexts = (
        measure_stored(spark.read.parquet(f"{path}/longer"))
        if context_length > 1
        else None
    )
    vocab = tokens.reshaped(tokens.frame.drop(*setting_exprs))
    index_path = f"{path}/{index_name}" if index_name else None
    return NextTokenModel(
        vocab, pairs, mix_weight, context_length, longer_contexts, index_path
    )


def load_or_fit_model(
    spark: SparkSession, data_dir: str, path: str, context_length: int = 1
) -> NextTokenModel:
    """Load the model at `path`, first fitting it on all songs and saving it if it does not exist.

    Raises an error if the saved model has a different `context_length`.
    """

    def fit_and_save() -> None:
        vocab, blocks = encoded_blocks(
            spark, data_dir, max_context=max(context_length, 1)
        )
        write_model(long_context.fit_long_context(blocks, vocab, context_length), path)

    progress = Progress(spark, path)
    if progress.has_settings() or not filesystem.exists(spark, f"{path}/tokens"):
        progress.require_same(context_length=context_length)
        progress.once("fitted", fit_and_save)
    model = read_model(spark, path)
    if model.tokens.n_rows and model.context_length != max(context_length, 1):
        raise ValueError(
            f"The model in {path} has a context_length of {model.context_length}."
        )
    return model


def next_token_model(
    spark: SparkSession, data_dir: str, *, mix_weight: float = MIX_WEIGHT
) -> DataFrame:
    """Return the smoothed next-token probability for each observed bigram."""
    return fit_on_all_songs(spark, data_dir, mix_weight).seen_pairs()


def two_token_context_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trigrams for a next-token model with a two-token context."""
    vocab, blocks = encoded_blocks(spark, data_dir)
    return language.trigram_counts(blocks, vocab)


def batch_losses(
    spark: SparkSession, data_dir: str, *, mix_weight: float = MIX_WEIGHT
) -> DataFrame:
    """Compute the next-token model's cross-entropy on the token stream, per batch and overall."""
    vocab, blocks = encoded_blocks(spark, data_dir)
    model, stream = run_concurrently(
        spark,
        lambda: language.fit_next_token(blocks, vocab, mix_weight),
        lambda: training.stream_by_id(blocks),
    )
    return language.sequence_loss(model, training.lane_batches(stream))


def held_out_decade_loss(
    spark: SparkSession, data_dir: str, *, mix_weight: float = MIX_WEIGHT
) -> DataFrame:
    """Compute the loss on each decade's lyrics using a model fitted on the other decades."""
    vocab, blocks = encoded_blocks(spark, data_dir)
    return language.held_out_loss(
        language.held_out_pairs(blocks, vocab), mix_weight=mix_weight
    )


def smoothing_weight_fit(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    iterations: int = 20,
) -> DataFrame:
    """Tune the model's mixing weight with EM on held-out decades, and return the weight and loss at each step.

    Each step is checkpointed under `out_dir`. A restart with the same input resumes from the last checkpoint.
    """
    progress = Progress(
        spark, f"{out_dir or new_folder(spark, 'smoothing_weight_fit')}/mixing_steps"
    )
    progress.require_same(input=data_dir, first_weight=MIX_WEIGHT)

    @cache
    def get_em_pairs() -> DataFrame:
        vocab, blocks = encoded_blocks(spark, data_dir)
        return language.prepare_em_pairs(language.held_out_pairs(blocks, vocab))

    def run_step(mix_weight: float) -> tuple[float | None, float | None]:
        return language.run_em_step(get_em_pairs(), mix_weight)

    history, weight = [], MIX_WEIGHT
    for step in range(iterations + 1):
        loss, next_weight = progress.once(f"step-{step}", partial(run_step, weight))
        if loss is None:
            break
        history.append((step, weight, loss))
        weight = next_weight
    return small_table(spark, history, "round_num int, mix_weight double, loss double")


def _song_split(blocks: DataFrame, data_dir: str, seed: int) -> Sized:
    split = split_songs(sequences.summarize_song_blocks(blocks), data_dir, seed)
    return split.reshaped(materialize(split.frame.select("song_id", "split_name")))


def _write_losses(losses: DataFrame, out_dir: str, *group_cols: str) -> DataFrame:
    """Write `song_losses`, then write the mean loss per target by split and `group_cols` to `split_losses`."""
    losses = write_table(losses, f"{out_dir}/song_losses")
    mean_loss = try_divide(F.sum(col("n_targets") * col("loss")), F.sum("n_targets"))
    split_losses = losses.groupBy("split_name", *group_cols).agg(
        F.sum("n_targets").alias("n_targets"), mean_loss.alias("loss")
    )
    write_table(split_losses, f"{out_dir}/split_losses")
    return losses


def next_token_train_eval(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    mix_weight: float = MIX_WEIGHT,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Fit a model on the training split, save it to `model`, and score every song with the saved model.

    Writes each song's loss to `song_losses`, and each split's mean loss per target to `split_losses`.
    """
    out_dir = out_dir or new_folder(spark, "next_token_train_eval")
    vocab, blocks = encoded_blocks(spark, data_dir)
    split = _song_split(blocks, data_dir, seed)
    fitted_model = language.fit_next_token(
        training.split_tokens(blocks, split, training.TRAIN), vocab, mix_weight
    )
    write_model(fitted_model, f"{out_dir}/model")
    model = read_model(spark, f"{out_dir}/model")
    losses = split.frame.join(
        language.song_losses(model, blocks), "song_id", "left"
    ).fillna({"n_targets": 0})
    return _write_losses(losses, out_dir)


def long_context_train_eval(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    context_length: int = long_context.CONTEXT_LENGTH,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Fit a model with a multi-token context, save it to `model`, and score every song at each context length.

    Writes each song's losses to `song_losses`, and each split's mean losses per target to `split_losses`.
    """
    out_dir = out_dir or new_folder(spark, "long_context_train_eval")
    vocab, blocks = encoded_blocks(spark, data_dir, max_context=max(context_length, 1))
    split = _song_split(blocks, data_dir, seed)
    fitted_model = long_context.fit_long_context(
        training.split_tokens(blocks, split, training.TRAIN), vocab, context_length
    )
    write_model(fitted_model, f"{out_dir}/model")
    scored = long_context.song_losses_by_length(
        read_model(spark, f"{out_dir}/model"), blocks
    )
    length = explode(sequence(lit(0), lit(context_length)))
    losses = (
        split.frame.join(scored, "song_id", "left")
        .fillna({"n_targets": 0})
        .withColumn("context_length", length)
    )
    loss = get("losses", "context_length").alias("loss")
    losses_by_length = losses.select(
        "song_id", "context_length", "split_name", "n_targets", loss
    )
    return _write_losses(losses_by_length, out_dir, "context_length")
