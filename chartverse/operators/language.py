"""A count-based next-token model and its evaluation losses.

Given the bigram count `n` and the total count `c` of all bigrams with the same context,

    P(token | context) = mix * n / c + (1 - mix) * U(token)

where U is the unigram probability with add-one smoothing. An unseen context falls back to P = U.
A model may also include counts for longer contexts; see `long_context` for how they are fitted and used.
"""

from dataclasses import dataclass
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    concat_ws,
    count,
    get,
    lit,
    log,
    lpad,
    posexplode,
    stack,
    try_divide,
    try_element_at,
    when,
)

from chartverse.operators.joins import skew_safe_join
from chartverse.operators.sequences import ngrams
from chartverse.operators.sizing import Sized, measure
from chartverse.scratch import materialize, new_folder
from chartverse.sources.paged import PagedTable, write_paged

MIX_WEIGHT = 0.9

PAIR_COLUMNS = ["context_id", "token_id"]

_EMPTY_KEY = "."


def context_key(last_token_id: int | None = None, history_key: str = _EMPTY_KEY) -> str:
    """Return the index key of the context formed by appending `last_token_id` to the one keyed by `history_key`."""
    return history_key if last_token_id is None else f"{last_token_id:08X}{history_key}"


@dataclass(frozen=True)
class NextTokenModel:
    """An interpolated n-gram language model.

    `tokens` has `token_id`, `token`, `unigram` (U) and `context_n` (c); `pairs` has `context_id`, `token_id` and `n`.
    If `context_length` exceeds 1, `longer` has `n` and `context_n` per multi-token `context` and `token_id`.
    `index_path` is the location of the index written by `write_index`, if any.
    """

    tokens: Sized
    pairs: Sized
    mix_weight: float = MIX_WEIGHT
    context_length: int = 1
    longer: Sized | None = None
    index_path: str | None = None

    def __post_init__(self) -> None:
        if not 0 <= self.mix_weight < 1:
            raise ValueError("The mixing weight must be at least 0 and below 1.")

    @property
    def contexts(self) -> Sized:
        """Lookup table of `context_n` by `context_id`."""
        return self.tokens.select("token_id AS context_id", "context_n")

    def _with_probability(self, pair_counts: DataFrame) -> DataFrame:
        joined = skew_safe_join(pair_counts, self.contexts, ["context_id"], "left")
        joined = skew_safe_join(
            joined, self.tokens.select("token_id", "unigram"), ["token_id"]
        )
        bigram_prob = coalesce("n", lit(0)) / col("context_n")
        interpolated = self.mix_weight * bigram_prob + (1 - self.mix_weight) * col(
            "unigram"
        )
        prob = when(col("context_n") > 0, interpolated).otherwise(col("unigram"))
        return joined.select(*pair_counts.columns, prob.alias("prob"))

    def score(self, df: DataFrame) -> DataFrame:
        """Add `prob`, the probability of each row's `token_id` given its `context_id`."""
        return self._with_probability(
            skew_safe_join(df, self.pairs, PAIR_COLUMNS, "left")
        ).drop("n")

    def entries(self) -> Sized:
        """Return the full model as rows of `context` (an array of ids), `token_id`, `mass` and `escape`.

        A token's probability is its `mass`, if any, plus the backoff weight `escape` times its probability given
        the context without its oldest id. The empty context covers every token, and an unlisted context backs off
        with weight 1.
        """
        mix = self.mix_weight
        smoothed_total = col("context_n") + self.tokens.n_rows
        pairs = skew_safe_join(self.pairs.frame, self.contexts, ["context_id"])
        levels = [
            self.tokens.frame.select(
                array().cast("array<int>"), "token_id", "unigram", lit(1.0)
            ),
            pairs.select(
                array("context_id"),
                "token_id",
                mix * col("n") / col("context_n"),
                lit(1.0 - mix),
            ),
        ]
        if self.longer:
            backoff_weight = self.tokens.n_rows / smoothed_total
            levels.append(
                self.longer.frame.select(
                    "context", "token_id", col("n") / smoothed_total, backoff_weight
                )
            )
        n_rows = sum(
            table.n_rows for table in (self.tokens, self.pairs, self.longer) if table
        )
        df = reduce(DataFrame.union, levels).toDF(
            "context", "token_id", "mass", "escape"
        )
        return Sized(df, n_rows, n_rows * (56 + 8 * self.context_length))

    def write_index(self, path: str) -> None:
        """Write the `entries` as a paged table keyed by `context_key`."""
        entries = self.entries()
        newest_first = (
            try_element_at("context", lit(-offset))
            for offset in range(1, self.context_length + 1)
        )
        hex_ids = (lpad(F.hex(token_id), 8, "0") for token_id in newest_first)
        keyed = entries.frame.withColumn(
            "key", concat_ws("", *hex_ids, lit(_EMPTY_KEY))
        ).drop("context")
        write_paged(keyed, entries.n_rows, path, ["token_id"])

    @cached_property
    def context_index(self) -> PagedTable:
        """The index at `index_path` or, if unset, one written to the shared folder on first access."""
        spark = self.tokens.frame.sparkSession
        path = self.index_path or new_folder(spark, "context-index")
        if not self.index_path:
            self.write_index(path)
        return PagedTable.open(spark, path)

    def seen_pairs(self) -> DataFrame:
        """Return `context_token`, `token`, `n` and `prob` for every bigram seen in training."""
        scored = self._with_probability(self.pairs.frame)
        return _decode_id_columns(
            scored, self.tokens, context_id="context_token", token_id="token"
        )


def _decode_id_columns(
    df: DataFrame, vocabulary: Sized, **output_names: str
) -> DataFrame:
    """Replace each id column in `output_names` with its decoded token column, preserving column order."""
    result = df
    for id_column, name in output_names.items():
        result = skew_safe_join(
            result,
            vocabulary.select(f"token_id AS {id_column}", f"token AS {name}"),
            [id_column],
        )
    return result.select(*(output_names.get(column, column) for column in df.columns))


def _pair_counts(blocks: DataFrame, *by: str) -> Sized:
    """Count each bigram as `n`. A song's first token has a null context, so the result also gives unigram counts."""
    counts = (
        ngrams(blocks, ["context_id"], *by)
        .groupBy(*by, *PAIR_COLUMNS)
        .agg(count("*").alias("n"))
    )
    return measure(counts, n_tokens="coalesce(sum(n), 0)")


def _token_counts(pair_counts: DataFrame, *by: str) -> DataFrame:
    """Count each token's occurrences in total (`token_n`) and as the context of another token (`context_n`)."""
    unpivoted = stack(lit(2), "token_id", "n", lit(None), "context_id", lit(None), "n")
    counts = pair_counts.select(
        *by, unpivoted.alias("token_id", "token_n", "context_n")
    ).dropna(subset="token_id")
    totals = (
        coalesce(F.sum(name), lit(0)).alias(name) for name in ("token_n", "context_n")
    )
    return counts.groupBy(*by, "token_id").agg(*totals)


def _unigram_probability(
    token_n: Column, n_tokens: Column | int, vocabulary: Sized
) -> Column:
    return (token_n + 1) / (n_tokens + vocabulary.n_rows)


def fit_next_token(
    blocks: DataFrame, vocabulary: Sized, mix_weight: float = MIX_WEIGHT
) -> NextTokenModel:
    """Fit a model by counting bigrams within each song in `blocks`. Every vocabulary token gets a probability."""
    counts = _pair_counts(blocks)
    tokens = vocabulary.frame.join(
        counts.reshaped(_token_counts(counts.frame)).hinted(), "token_id", "left"
    ).select(
        "token_id",
        "token",
        _unigram_probability(
            coalesce("token_n", lit(0)), counts.metrics["n_tokens"], vocabulary
        ).alias("unigram"),
        coalesce("context_n", lit(0)).alias("context_n"),
    )
    return NextTokenModel(
        measure(tokens),
        counts.reshaped(counts.frame.dropna(subset="context_id")),
        mix_weight,
    )


def trigram_counts(blocks: DataFrame, vocabulary: Sized) -> DataFrame:
    """Return each trigram's count and its `share` of the total for its two-token context."""
    context = ["first_id", "second_id"]
    counts = (
        ngrams(blocks, context)
        .dropna()
        .groupBy(*context, "token_id")
        .agg(count("*").alias("n"))
    )
    # After aggregation, even the most frequent context has at most one row per vocabulary token.
    shares = counts.withColumn(
        "share", col("n") / F.sum("n").over(Window.partitionBy(*context))
    )
    return _decode_id_columns(
        shares,
        vocabulary,
        first_id="first_token",
        second_id="second_token",
        token_id="token",
    )


def surprisal(probability: Column | str) -> Column:
    """Return the negative natural log of a probability, avoiding negative zero."""
    return F.abs(log(probability))


def _score_pairs(model: NextTokenModel, pairs: DataFrame) -> DataFrame:
    """Apply `model.score` to token-level rows. If scoring requires shuffles, score distinct pairs and join back."""
    if model.pairs.is_small and model.tokens.is_small:
        return model.score(pairs)
    return skew_safe_join(
        pairs,
        measure(model.score(pairs.select(*PAIR_COLUMNS).distinct())),
        PAIR_COLUMNS,
    )


def song_losses(model: NextTokenModel, blocks: DataFrame) -> DataFrame:
    """Return the bigram count and mean cross-entropy of each song with at least one bigram."""
    scored = _score_pairs(
        model, ngrams(blocks, ["context_id"], "song_id").dropna(subset="context_id")
    )
    return scored.groupBy("song_id").agg(
        count("*").alias("n_targets"), avg(surprisal("prob")).alias("loss")
    )


def sequence_loss(model: NextTokenModel, batches: DataFrame) -> DataFrame:
    """Return the mean cross-entropy of each batch from `lane_batches`, and the mean across batches."""
    inputs = batches.select(
        "batch_num", "y", posexplode("x").alias("index", "context_id")
    )
    pairs = inputs.select(
        "batch_num", "context_id", get("y", col("index")).alias("token_id")
    )
    per_batch = (
        _score_pairs(model, pairs)
        .groupBy("batch_num")
        .agg(avg(surprisal("prob")).alias("loss"))
    )
    losses = measure(per_batch, mean="avg(loss)")
    return losses.frame.withColumn(
        "mean_loss", lit(losses.metrics["mean"]).cast("double")
    )


def held_out_pairs(
    blocks: DataFrame, vocabulary: Sized, by: str = "song_decade"
) -> DataFrame:
    """Return each group's bigram counts `n` with both components of P under a leave-one-group-out model.

    `seen` is n / c, or null if the context is unseen in the other groups, and `unigram` is U. Each model is
    derived by subtracting the held-out group's counts from the totals, so all models are computed in one pass.
    """
    counts = _pair_counts(blocks, by)

    def sum_other_groups(count_column: str, *keys: str) -> Column:
        return F.sum(count_column).over(Window.partitionBy(*keys)) - col(count_column)

    group_size = F.sum("token_n").over(Window.partitionBy(by))
    unigram = _unigram_probability(
        sum_other_groups("token_n", "token_id"),
        counts.metrics["n_tokens"] - group_size,
        vocabulary,
    )
    tokens = measure(
        _token_counts(counts.frame, by).select(
            by,
            "token_id",
            unigram.alias("unigram"),
            sum_other_groups("context_n", "token_id").alias("context_n"),
        )
    )
    pairs = counts.frame.dropna(subset="context_id").withColumn(
        "pair_n", sum_other_groups("n", *PAIR_COLUMNS)
    )
    pairs = skew_safe_join(
        pairs,
        tokens.select(by, "token_id AS context_id", "context_n"),
        [by, "context_id"],
    )
    pairs = skew_safe_join(
        pairs, tokens.select(by, "token_id", "unigram"), [by, "token_id"]
    )
    return pairs.select(
        by, "n", try_divide("pair_n", "context_n").alias("seen"), "unigram"
    )


def _interpolated_probability(mix_weight: float) -> Column:
    return mix_weight * col("seen") + (1 - mix_weight) * col("unigram")


def _count_weighted_mean(value: Column) -> Column:
    return F.sum(col("n") * value) / F.sum("n")


def held_out_loss(
    pairs: DataFrame, by: str = "song_decade", mix_weight: float = MIX_WEIGHT
) -> DataFrame:
    """Return the loss and the unigram-only `baseline_loss` for each group in `held_out_pairs`."""
    return pairs.groupBy(by).agg(
        F.sum("n").alias("n_targets"),
        F.sum(when(col("seen") > 0, 0).otherwise(col("n"))).alias("n_unseen"),
        _count_weighted_mean(
            surprisal(coalesce(_interpolated_probability(mix_weight), "unigram"))
        ).alias("loss"),
        _count_weighted_mean(surprisal("unigram")).alias("baseline_loss"),
    )


def prepare_em_pairs(pairs: DataFrame) -> DataFrame:
    """Aggregate the `held_out_pairs` that depend on the mixing weight and materialize them for EM iterations."""
    return materialize(
        pairs.dropna(subset="seen")
        .groupBy("seen", "unigram")
        .agg(F.sum("n").alias("n"))
    )


def run_em_step(
    em_pairs: DataFrame, mix_weight: float
) -> tuple[float | None, float | None]:
    """Run one EM step, returning the held-out loss at `mix_weight` and a new weight with equal or lower loss."""
    prob = _interpolated_probability(mix_weight)
    responsibility = mix_weight * col("seen") / prob
    return tuple(
        em_pairs.agg(
            _count_weighted_mean(surprisal(prob)), _count_weighted_mean(responsibility)
        ).collect()[0]
    )
