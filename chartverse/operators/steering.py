"""Bias a next-token distribution toward a topic.

A *style* multiplies each token's probability by its steering weight and renormalizes the results to
sum to 1. Each labelled topic is a style. In the default style, all weights are 1.
"""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    lit,
    nth_value,
    rint,
    when,
    zeroifnull,
)

from chartverse.operators.joins import skew_safe_join
from chartverse.operators.language import NextTokenModel
from chartverse.operators.ordering import top_per_group
from chartverse.operators.sizing import Sized, measure
from chartverse.scratch import materialize, new_folder
from chartverse.sources.paged import PagedTable, write_paged
from chartverse.sources.tables import small_table

# Topic ids double as style ids. The minimum bigint is reserved for the default style, so no topic can use it.
DEFAULT_STYLE = -(2**63)
NO_CONTEXT = -1

# The columns that determine a next-token distribution.
STYLE_CONTEXT_KEYS = ["style", "context_id"]

# Probabilities equal to this many decimal places are tied. Ties are broken by token in ascending order.
TIE_DECIMALS = 12


@dataclass(frozen=True)
class Steering:
    """The `style` of each usable `topic_label`, and the positive `steer_weight` per style and `token_id`."""

    styles: Sized
    weights: Sized

    @cached_property
    def style_index(self) -> PagedTable:
        """The weights as a paged table keyed by style, written to shared scratch storage on first access."""
        index_df = self.weights.frame.selectExpr(
            "string(style) AS key", "token_id", "steer_weight"
        )
        path = new_folder(index_df.sparkSession, "style-index")
        write_paged(index_df, self.weights.n_rows, path, ["token_id"])
        return PagedTable.open(index_df.sparkSession, path)

    def requests(self, prompts: DataFrame, vocabulary: Sized) -> DataFrame:
        """Add each prompt's `style`, a `steered` flag, and its start token's `context_id`."""
        context_ids = vocabulary.select(
            "token AS start_token", "token_id AS context_id"
        )
        return skew_safe_join(
            skew_safe_join(prompts, context_ids, ["start_token"], "left"),
            self.styles,
            ["topic_label"],
            "left",
        ).withColumns(
            {
                "context_id": coalesce("context_id", lit(NO_CONTEXT)),
                "steered": col("style").isNotNull(),
                "style": coalesce("style", lit(DEFAULT_STYLE)),
            }
        )


def no_steering(vocabulary: Sized) -> Steering:
    """Build a `Steering` that applies the default style regardless of a prompt's label."""
    weights = vocabulary.frame.select(
        lit(DEFAULT_STYLE).alias("style"), "token_id", lit(1.0).alias("steer_weight")
    )
    empty_styles = small_table(
        weights.sparkSession, [], "topic_label string, style bigint"
    )
    return Steering(Sized(empty_styles, 0, 0), vocabulary.reshaped(weights))


def topic_steering(
    vocabulary: Sized, steer_weights: DataFrame, labels: DataFrame
) -> Steering:
    """Build the default style plus one style per labelled topic with a positive weight for a vocabulary token."""
    labelled = steer_weights.filter(col("steer_weight") > 0).join(
        labels, "topic_id", "left_semi"
    )
    topic_weights = labelled.join(vocabulary.hinted(), "token").selectExpr(
        "topic_id AS style", "token_id", "steer_weight"
    )
    weights = measure(topic_weights.union(no_steering(vocabulary).weights.frame))
    style_ids = weights.frame.select("style").distinct()
    return Steering(
        measure(
            labels.selectExpr("topic_label", "topic_id AS style").join(
                style_ids, "style"
            )
        ),
        weights,
    )


def _backoff() -> Column:
    return col("unigram") * col("steer_weight")


def _styled_tokens(model: NextTokenModel, steering: Steering, k: int) -> Sized:
    """Return each style's tokens with its `backoff_total` and a `competes` flag marking backoff candidates.

    Unseen tokens rank in the same order after every context, so only the first `k` in that order, plus
    any that may tie with the k-th, can be among the `k` most probable.
    """
    window = Window.partitionBy("style").orderBy(_backoff().desc())
    window = window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    tie_tolerance = (
        2
        * 10.0**-TIE_DECIMALS
        * F.max("steer_weight").over(window)
        / (1 - model.mix_weight)
    )
    is_candidate = (
        _backoff() >= zeroifnull(nth_value(_backoff(), k).over(window)) - tie_tolerance
    )
    tokens = skew_safe_join(
        steering.weights.frame,
        model.tokens.select("token_id", "token", "unigram"),
        ["token_id"],
    )
    return measure(
        tokens.withColumns(
            {"backoff_total": F.sum(_backoff()).over(window), "competes": is_candidate}
        )
    )


def predict_top_k_tokens(
    model: NextTokenModel, steering: Steering, prompts: DataFrame, k: int
) -> DataFrame:
    """Return the `k` most probable tokens after each prompt's start token, under the prompt's style.

    Requests are deduplicated before scoring, and only candidate tokens are scored rather than the full vocabulary.
    """
    requests = steering.requests(prompts, model.tokens)
    tokens = _styled_tokens(model, steering, k)
    deduped = skew_safe_join(
        requests.select(*STYLE_CONTEXT_KEYS).distinct(),
        model.contexts,
        ["context_id"],
        "left",
    )
    deduped = materialize(deduped.fillna({"context_n": 0}))
    seen = deduped.join(model.pairs.frame, "context_id")
    unseen = deduped.join(
        tokens.hinted()
        .filter("competes")
        .select("style", "token_id", lit(0).alias("n")),
        "style",
    )
    candidates = (
        seen.unionByName(unseen)
        .groupBy(*STYLE_CONTEXT_KEYS, "context_n", "token_id")
        .agg(F.max("n").alias("n"))
    )

    mix_weight = when(col("context_n") > 0, model.mix_weight).otherwise(0.0)
    bigram_score = (
        mix_weight * col("n") / greatest("context_n", lit(1)) * col("steer_weight")
    )
    normalizer = F.sum(bigram_score).over(Window.partitionBy(*STYLE_CONTEXT_KEYS)) + (
        1 - mix_weight
    ) * col("backoff_total")
    scored = skew_safe_join(candidates, tokens, ["style", "token_id"]).select(
        *STYLE_CONTEXT_KEYS,
        "token",
        ((bigram_score + (1 - mix_weight) * _backoff()) / normalizer).alias("prob")
    )
    top_k = top_per_group(
        scored,
        STYLE_CONTEXT_KEYS,
        [rint(col("prob") * 10**TIE_DECIMALS).desc(), "token"],
        k,
        "token_rank",
    )
    return skew_safe_join(requests, measure(top_k), STYLE_CONTEXT_KEYS).select(
        "prompt_id", "token_rank", "steered", "token", "prob"
    )
