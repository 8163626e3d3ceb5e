"""Text generation for a table of prompts.

Tokens are sampled sequentially, so work is parallelized across prompts. Each token is chosen by inverse transform
sampling, using a uniform value hashed from the seed, the prompt and the step. A task runs all steps for its
prompts, so the number of Spark jobs does not depend on the text length. Small models are broadcast. For larger
models, tasks read the contexts they need from a sorted index, which each executor unpacks once from shared
storage to local disk. Both strategies sample the same tokens.
"""

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    concat_ws,
    lit,
    sequence,
    struct,
    transform,
)

from chartverse.functions.seeded import DEFAULT_SEED, seeded_uniform
from chartverse.functions.text import SONG_END, split_literal
from chartverse.operators.arrays import to_list_array, to_matrix
from chartverse.operators.jitter import NOISE_VARIANCE, jitter_sequences
from chartverse.operators.language import NextTokenModel
from chartverse.operators.paged_walking import sample_tokens_paged
from chartverse.operators.sizing import Sized
from chartverse.operators.steering import STYLE_CONTEXT_KEYS, Steering
from chartverse.operators.training import decode_sequences
from chartverse.operators.walking import context_levels, sample_tokens
from chartverse.session import parallelism, run_concurrently
from chartverse.sources.context_files import ContextFiles
from chartverse.sources.paged import PageReader

TEXT_LENGTH = 1000

# Arrow batches are sized by row count, and a task holds several copies of every token in a batch.
_TOKENS_PER_TASK = 500_000


def estimate_task_count(prompts: DataFrame, length: int) -> int:
    """Estimate the task count from the size of the generated text, which is far larger than the prompts."""
    return max(
        parallelism(prompts.sparkSession),
        math.ceil(prompts.count() * length / _TOKENS_PER_TASK),
    )


def step_uniforms(length: int, seed: int) -> Column:
    """Return an array column with one seeded uniform value for each sampling step of a prompt."""
    steps = sequence(lit(0), lit(length - 1))
    return transform(
        steps, lambda step: seeded_uniform(seed, "draw", "prompt_id", step)
    )


def _sample_with_broadcast(
    requests: DataFrame,
    vocabulary: Sized,
    entries: Sized,
    weights: Sized,
    uniforms: Column,
) -> DataFrame:
    """Sample from a broadcast model and add `draws`, a struct of `drawn_tokens` and `log_prob`."""
    spark = requests.sparkSession
    broadcast_model = spark.sparkContext.broadcast(
        run_concurrently(spark, vocabulary.to_arrow, entries.to_arrow, weights.to_arrow)
    )

    def sample_batches(
        batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        vocab_table, entry_table, weight_table = broadcast_model.value
        tokens = vocab_table.sort_by("token_id")["token"].combine_chunks()
        levels = context_levels(entry_table, len(vocab_table))
        weight_styles, weight_token_ids, steer_weights = (
            weight_table[name].to_numpy()
            for name in ("style", "token_id", "steer_weight")
        )
        for styles, start_ids, uniform_values in batches:
            styles = styles.to_numpy()
            start_ids = start_ids.to_numpy()
            uniform_values = to_matrix(uniform_values)
            ids = np.empty(uniform_values.shape, np.int64)
            log_prob = np.empty(len(styles))
            for style in np.unique(styles):
                mask = styles == style
                weight_mask = weight_styles == style
                token_weights = np.bincount(
                    weight_token_ids[weight_mask],
                    steer_weights[weight_mask],
                    len(tokens),
                )
                ids[mask], log_prob[mask] = sample_tokens(
                    levels, token_weights, start_ids[mask], uniform_values[mask]
                )
            sampled_tokens = to_list_array(tokens.take(ids.ravel()), len(ids))
            yield pa.StructArray.from_arrays(
                [sampled_tokens, log_prob], ["drawn_tokens", "log_prob"]
            )

    sample_udf = arrow_udf(
        sample_batches, "struct<drawn_tokens: array<string>, log_prob: double>"
    )
    return requests.withColumn("draws", sample_udf(*STYLE_CONTEXT_KEYS, uniforms))


def _sample_with_paging(
    requests: DataFrame, model: NextTokenModel, steering: Steering, uniforms: Column
) -> DataFrame:
    """Add `draws` like `_sample_with_broadcast`, but read the model from paged indexes.

    Each task holds only a bounded cache and a few numbers per vocabulary token.
    """
    context_index = model.context_index
    style_index = steering.style_index
    n_tokens = model.tokens.n_rows
    context_length = model.context_length

    def sample_batches(
        batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        index = ContextFiles(context_index, context_length)
        with PageReader(style_index, cached_pages=1) as weight_reader:
            for styles, start_ids, uniform_values in batches:
                styles, start_ids, uniform_values = (
                    styles.to_numpy(),
                    start_ids.to_numpy(),
                    to_matrix(uniform_values),
                )
                ids, log_prob = np.empty(uniform_values.shape, np.int32), np.empty(
                    len(styles)
                )
                for style in np.unique(styles):
                    mask, weight_rows = (
                        styles == style,
                        weight_reader.rows([str(style)])[str(style)],
                    )
                    token_weights = np.bincount(
                        weight_rows["token_id"], weight_rows["steer_weight"], n_tokens
                    )
                    ids[mask], log_prob[mask] = sample_tokens_paged(
                        index, token_weights, start_ids[mask], uniform_values[mask]
                    )
                yield pa.StructArray.from_arrays(
                    [to_list_array(ids.ravel(), len(ids)), log_prob],
                    ["ids", "log_prob"],
                )

    sample_udf = arrow_udf(
        sample_batches, "struct<ids: array<int>, log_prob: double>"
    ).asNondeterministic()
    sampled = requests.withColumn(
        "draws", sample_udf(*STYLE_CONTEXT_KEYS, uniforms)
    ).select(*requests.columns, "draws.*")
    decoded = decode_sequences(
        sampled, [*requests.columns, "log_prob"], col("ids"), model.tokens
    )
    return decoded.withColumn(
        "draws", struct(col("tokens").alias("drawn_tokens"), "log_prob")
    )


def _generated_text_column(tokens_column: str) -> Column:
    return concat_ws(" ", "start_token", tokens_column).alias("generated_text")


def assemble_texts(sampled: DataFrame, prompt_columns: Sequence[str]) -> DataFrame:
    """Flatten sampled requests into `prompt_columns`, `steered`, `drawn_tokens`, `generated_text` and `log_prob`."""
    return sampled.select(
        *prompt_columns,
        "steered",
        "draws.drawn_tokens",
        _generated_text_column("draws.drawn_tokens"),
        "draws.log_prob",
    )


def generate(
    model: NextTokenModel,
    steering: Steering,
    prompts: DataFrame,
    length: int = TEXT_LENGTH,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Sample `length` tokens per prompt, conditioning each token on the preceding ones."""
    if not model.tokens.n_rows and not prompts.isEmpty():
        raise ValueError("A model without tokens cannot generate text.")
    entries = model.entries()
    uniforms = step_uniforms(length, seed)
    can_broadcast = (
        model.tokens.is_small and entries.is_small and steering.weights.is_small
    )
    n_tasks = estimate_task_count(prompts, length)
    # Prompts with the same style are sampled together, so keep the number of styles per partition low.
    requests = steering.requests(prompts, model.tokens).repartitionByRange(
        n_tasks, "style", "prompt_id"
    )
    if can_broadcast:
        sampled = _sample_with_broadcast(
            requests, model.tokens, entries, steering.weights, uniforms
        )
    else:
        sampled = _sample_with_paging(requests, model, steering, uniforms)
    return assemble_texts(sampled, prompts.columns)


def substitute_words(
    texts: DataFrame,
    index: Sized,
    variance: float = NOISE_VARIANCE,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add `varied_tokens`, the sampled words replaced by random near neighbours, and rebuild the text from them.

    Substitution runs after sampling, so it never affects subsequent tokens. Marker tokens are preserved.
    """
    sampled = texts.drop("generated_text")
    jittered = jitter_sequences(
        sampled, "prompt_id", "drawn_tokens", index, variance, seed
    )
    return jittered.select(
        *sampled.columns, "varied_tokens", _generated_text_column("varied_tokens")
    )


def split_generated(texts: DataFrame) -> DataFrame:
    """Split texts from `substitute_words` into `songs` at each end marker, without trimming or dropping any."""
    return texts.withColumn(
        "songs", split_literal(col("generated_text"), SONG_END)
    ).drop("varied_tokens")
