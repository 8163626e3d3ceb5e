"""Latent Dirichlet allocation by batch variational Bayes (Blei, Ng and Jordan 2003), and topic inference.

Each iteration is one Spark job. Tasks infer the topic mixtures of their songs and accumulate expected
topic-term counts (E-step); a `groupBy` on the term then produces the next model (M-step). Every iteration
uses all songs and there is no per-partition sampling, so the fit is reproducible on any cluster
up to floating-point summation order.

Mixtures are reinitialized in every iteration, so the topics' variational weights are the only training state.
Checkpointing them lets an interrupted fit resume exactly, and weights from an earlier fit can warm-start a new one.
"""

import logging
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    collect_list,
    count,
    exp,
    explode,
    expr,
    get,
    greatest,
    inline,
    lit,
    log,
    map_from_entries,
    posexplode,
    sequence,
    sort_array,
    struct,
    try_element_at,
)

from chartverse.functions.seeded import DEFAULT_SEED, seeded_hash, seeded_uniform
from chartverse.operators.arrays import to_list_array, to_matrix
from chartverse.operators.joins import skew_safe_join
from chartverse.operators.sequences import collect_in_order
from chartverse.operators.sizing import Sized, measure
from chartverse.operators.topics import (
    numbered_topics,
    relative_importance,
    term_weights,
)
from chartverse.operators.vocabulary import encode_tokens, assign_token_ids
from chartverse.scratch import materialize
from chartverse.sources.stores import Progress
from chartverse.sources.tables import write_table

N_TOPICS = 40

# Number of updates to each song's topic mixture, starting from uniform proportions.
MIXTURE_STEPS = 10

# Convergence threshold on the relative improvement in token log-likelihood per iteration.
TOLERANCE = 2e-4
MAX_ITERATIONS = 200

_MIXTURES_SCHEMA = (
    "song_id string, n_tokens bigint, proportions array<double>, log_likelihood double"
)
_WEIGHTS_PER_GROUP = 100_000


def doc_term_matrix(bag: DataFrame, vocabulary: Sized) -> DataFrame:
    """Convert each song's `bag_of_words` to a sparse row of sorted `token_ids` and their `token_counts`."""
    encoded = encode_tokens(bag, vocabulary).dropna(subset="token_id")
    rows = encoded.groupBy("song_id").agg(
        sort_array(collect_list(struct("token_id", "n"))).alias("cells")
    )
    return rows.select(
        "song_id",
        lit(vocabulary.n_rows).alias("n_terms"),
        col("cells.token_id").alias("token_ids"),
        col("cells.n").alias("token_counts"),
    )


def _exp_digamma(x: np.ndarray) -> np.ndarray:
    """Approximate exp(digamma(x)) using three steps of the recurrence and the asymptotic series."""
    shifted = x + 2.5
    return (shifted + 1 / (24 * shifted)) * np.exp(-1 / x - 1 / (x + 1) - 1 / (x + 2))


def _batch_songs_by_length(
    batch: pa.RecordBatch, n_topics: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield (row indices, flat cell indices, counts) for groups of matrix rows of similar length.

    Shorter rows are padded with zero counts so that each group is a rectangular array.
    """
    lengths = batch["token_ids"].value_lengths().to_numpy()
    offsets = np.cumsum(lengths) - lengths
    counts = batch["token_counts"].flatten().to_numpy()
    remaining = np.argsort(-lengths)
    while len(remaining):
        columns = np.arange(lengths[remaining[0]])
        rows, remaining = np.split(
            remaining, [max(1, _WEIGHTS_PER_GROUP // (len(columns) * n_topics))]
        )
        is_valid = columns < lengths[rows, None]
        cells = offsets[rows, None] + columns * is_valid
        yield rows, cells, counts[cells] * is_valid


def _mix_term_weights(weights: np.ndarray, mixture: np.ndarray) -> np.ndarray:
    """Return the mixture-weighted sum of topic weights for each song and term."""
    return (weights @ mixture[:, :, None])[:, :, 0] + 1e-300


def _fit_mixtures(
    counts: np.ndarray, weights: np.ndarray, prior: float, steps: int
) -> np.ndarray:
    """Return gamma, each song's expected token count per topic plus the prior. With a zero prior this is plain EM."""
    mixture = np.ones((len(counts), weights.shape[2]))
    for _ in range(steps):
        gamma = (
            prior
            + mixture
            * ((counts / _mix_term_weights(weights, mixture))[:, None, :] @ weights)[
                :, 0, :
            ]
        )
        mixture = _exp_digamma(gamma) if prior else gamma
    return gamma


def _reindex_ids(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the unique values of dense `ids` in ascending order and the inverse indices, without a sort."""
    is_used = np.bincount(ids.ravel()) > 0
    return np.flatnonzero(is_used).astype(ids.dtype), (is_used.cumsum() - 1).take(ids)


def _accumulate_sufficient_stats(
    stats: np.ndarray, terms: np.ndarray, ratios: np.ndarray, mixture: np.ndarray
) -> None:
    """Add each song's `mixture`, scaled by its `ratios`, to the `stats` rows of its `terms` in one matrix product."""
    unique_terms, inverse = _reindex_ids(terms)
    cells = inverse + len(unique_terms) * np.arange(len(terms))[:, None]
    by_song = np.bincount(
        cells.ravel(), ratios.ravel(), len(terms) * len(unique_terms)
    ).reshape(len(terms), -1)
    stats[unique_terms] += by_song.T @ mixture


def _with_weights(
    matrix: DataFrame, terms: Sized
) -> tuple[DataFrame, Callable, Broadcast | None]:
    """Return the matrix, a per-batch term lookup function, and the broadcast variable, if any.

    The lookup returns a batch's unique term ids, their weights, and each cell's index into them.
    Small models are broadcast. For large models, each song is joined with the weights of its own terms.
    """
    if terms.is_small:
        table = terms.select("token_id", "weights").to_arrow().sort_by("token_id")
        broadcast_weights = matrix.sparkSession.sparkContext.broadcast(
            to_matrix(table["weights"])
        )
    else:
        cells = matrix.select("song_id", explode("token_ids").alias("token_id"))
        by_song = skew_safe_join(cells, terms, ["token_id"]).groupBy("song_id")
        matrix = matrix.join(
            by_song.agg(collect_in_order("weights", "token_id").alias("weights")),
            "song_id",
        )
        broadcast_weights = None

    def lookup_terms(
        batch: pa.RecordBatch,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        ids, term_idx = _reindex_ids(batch["token_ids"].flatten().to_numpy())
        if broadcast_weights:
            return ids, broadcast_weights.value[ids], term_idx
        cell_idx = np.empty(len(ids), np.int64)
        cell_idx[term_idx] = np.arange(len(term_idx))
        return ids, to_matrix(batch["weights"].flatten())[cell_idx], term_idx

    return matrix, lookup_terms, broadcast_weights


@dataclass(frozen=True)
class TopicModel:
    """A topic model stored as `terms`, a table of dense `token_id` and `weights`, with per-topic weight `totals`.

    With a nonzero `prior`, the weights are Dirichlet parameters; with 0 they are point estimates. `history`
    holds the token log-likelihood bound from each training iteration.
    """

    terms: Sized
    totals: Sequence[float]
    prior: float
    mixture_steps: int = MIXTURE_STEPS
    history: tuple[float, ...] = ()

    def _expected_weights(self) -> Callable[[np.ndarray], np.ndarray]:
        totals = np.array(self.totals)
        transform = _exp_digamma if self.prior else np.asarray
        return lambda weights: transform(weights) / transform(totals)

    def mixtures(self, matrix: DataFrame) -> DataFrame:
        """Infer each song's topic `proportions`, along with its `n_tokens` and their `log_likelihood`."""
        matrix, lookup_terms, _ = _with_weights(matrix, self.terms)
        totals = np.array(self.totals)
        prior = self.prior
        steps = self.mixture_steps
        expectation = self._expected_weights()

        def infer_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                _, weights, term_idx = lookup_terms(batch)
                expected = expectation(weights)
                probs = weights / totals
                proportions = np.empty((len(batch), len(totals)))
                n_tokens = np.empty(len(batch), np.int64)
                log_likelihood = np.empty(len(batch))
                for rows, cells, counts in _batch_songs_by_length(batch, len(totals)):
                    gamma = _fit_mixtures(
                        counts, expected[term_idx[cells]], prior, steps
                    )
                    proportions[rows] = gamma / gamma.sum(axis=1, keepdims=True)
                    n_tokens[rows] = counts.sum(axis=1)
                    log_likelihood[rows] = (
                        counts
                        * np.log(
                            _mix_term_weights(probs[term_idx[cells]], proportions[rows])
                        )
                    ).sum(axis=1)
                columns = [
                    batch["song_id"],
                    n_tokens,
                    to_list_array(proportions.ravel(), len(batch)),
                    log_likelihood,
                ]
                yield pa.record_batch(
                    columns, ["song_id", "n_tokens", "proportions", "log_likelihood"]
                )

        return matrix.mapInArrow(infer_partition, _MIXTURES_SCHEMA)

    def refined(
        self, matrix: DataFrame, persist: Callable[[DataFrame], DataFrame] = materialize
    ) -> "TopicModel":
        """Run one iteration over all songs and return the updated model, storing its terms with `persist`."""
        matrix, lookup_terms, broadcast_weights = _with_weights(matrix, self.terms)
        n_topics = len(self.totals)
        prior = self.prior
        steps = self.mixture_steps
        expectation = self._expected_weights()

        def compute_batch_stats(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
            """Return a batch's term ids and, per term, its expected topic counts followed by its log-likelihood."""
            ids, weights, term_idx = lookup_terms(batch)
            expected = expectation(weights)
            stats = np.zeros(weights.shape)
            log_likelihood = np.zeros(len(ids))
            for _, cells, counts in _batch_songs_by_length(batch, n_topics):
                terms = term_idx[cells]
                song_weights = expected.take(terms, axis=0)
                gamma = _fit_mixtures(counts, song_weights, prior, steps)
                mixture = _exp_digamma(gamma) / _exp_digamma(
                    gamma.sum(axis=1, keepdims=True)
                )
                normalizer = _mix_term_weights(song_weights, mixture)
                _accumulate_sufficient_stats(stats, terms, counts / normalizer, mixture)
                np.add.at(
                    log_likelihood, terms.ravel(), (counts * np.log(normalizer)).ravel()
                )
            return ids, np.column_stack([stats * expected, log_likelihood])

        def compute_partition_stats(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            ids, sums = reduce(
                _sum_by_term,
                map(compute_batch_stats, batches),
                (np.int32([]), np.zeros((0, n_topics + 1))),
            )
            expected_counts = to_list_array(sums[:, :-1].ravel(), len(ids))
            yield pa.record_batch(
                [ids, expected_counts, sums[:, -1]], ["token_id", "credit", "fit"]
            )

        stats_df = matrix.drop("song_id").mapInArrow(
            compute_partition_stats, "token_id int, credit array<double>, fit double"
        )
        weights = expr(
            _topic_array_expr(f"sum(credit[{{}}]) + {prior!r}D", n_topics)
        ).alias("weights")
        terms = _materialize_terms(
            stats_df.groupBy("token_id").agg(weights, F.sum("fit").alias("fit")),
            n_topics,
            persist,
        )
        if broadcast_weights:
            broadcast_weights.destroy()
        return replace(
            self,
            terms=terms,
            totals=terms.metrics["totals"],
            history=(*self.history, terms.metrics["fit"]),
        )

    def has_converged(self, tolerance: float) -> bool:
        """Return whether the last iteration's relative improvement in log-likelihood was at most `tolerance`."""
        return len(self.history) > 1 and self.history[-1] - self.history[
            -2
        ] <= tolerance * abs(self.history[-1])

    def topic_terms(self, vocabulary: Sized) -> DataFrame:
        """Return the model in long format: `topic_id`, `term` and `weight`."""
        joined = self.terms.frame.join(vocabulary.hinted(), "token_id")
        exploded = joined.select(
            col("token").alias("term"),
            posexplode("weights").alias("topic_id", "weight"),
        )
        return exploded.select(col("topic_id").cast("bigint"), "term", "weight")


def _topic_array_expr(template: str, n_topics: int) -> str:
    return f"array({', '.join(map(template.format, range(n_topics)))})"


def _sum_by_term(
    *parts: tuple[np.ndarray, np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Sum partial aggregates by term id. Each part holds sorted term ids and one row of values per id."""
    ids = reduce(np.union1d, (part_ids for part_ids, _ in parts))
    total = np.zeros((len(ids), parts[0][1].shape[1]))
    for part_ids, rows in parts:
        total[ids.searchsorted(part_ids)] += rows
    return ids, total


def _materialize_terms(
    terms: DataFrame,
    n_topics: int,
    persist: Callable[[DataFrame], DataFrame] = materialize,
) -> Sized:
    return measure(
        terms,
        persist,
        totals=_topic_array_expr("coalesce(sum(weights[{}]), 0D)", n_topics),
        fit="sum(fit)",
    )


def _init_terms(
    matrix: DataFrame, vocabulary: Sized, n_topics: int, seed: int
) -> Sized:
    """Initialize each topic with noise plus one random song, which converges faster than noise alone."""
    sampled = matrix.orderBy(
        seeded_hash(seed, "topic seed", "song_id"), "song_id"
    ).limit(n_topics)
    songs = sampled.agg(
        collect_in_order(arrays_zip("token_ids", "token_counts"), "song_id").alias(
            "songs"
        )
    )
    cells = songs.select(posexplode("songs").alias("topic", "song")).select(
        "topic", inline("song")
    )
    boosts = cells.groupBy(col("token_ids").alias("token_id")).agg(
        map_from_entries(collect_list(struct("topic", "token_counts"))).alias("boosts")
    )

    def init_weight(topic: Column) -> Column:
        boost = coalesce(try_element_at("boosts", topic), lit(0))
        return 0.5 + seeded_uniform(seed, "topic noise", "token_id", topic) + boost

    ids = matrix.sparkSession.range(vocabulary.n_rows).select(
        col("id").cast("int").alias("token_id")
    )
    weights = F.transform(sequence(lit(0), lit(n_topics - 1)), init_weight).alias(
        "weights"
    )
    terms = ids.join(boosts, "token_id", "left").select(
        "token_id", weights, lit(-np.inf).alias("fit")
    )
    return _materialize_terms(terms, n_topics)


def _warm_start_terms(
    topic_terms: DataFrame, vocabulary: Sized, n_topics: int
) -> Sized:
    """Map an earlier fit's weights to this vocabulary's ids. New terms are initialized to the prior."""
    topics = numbered_topics(topic_terms)
    if topics.n_rows != n_topics:
        raise ValueError(
            f"A fit of {n_topics} topics cannot start from one of {topics.n_rows}."
        )
    reindexed = skew_safe_join(topic_terms, topics, ["topic_id"]).selectExpr(
        "position AS topic_id", "term", "weight"
    )
    topic_ids = sequence(lit(0), lit(n_topics - 1))
    terms = vocabulary.frame.join(
        term_weights(reindexed, topic_ids), col("token") == col("term"), "left"
    )
    weights = F.transform(
        topic_ids, lambda topic: greatest(get("weights", topic), lit(1 / n_topics))
    )
    return _materialize_terms(
        terms.select("token_id", weights.alias("weights"), lit(-np.inf).alias("fit")),
        n_topics,
    )


def _refine_and_checkpoint(
    model: TopicModel, matrix: DataFrame, state: Progress
) -> TopicModel:
    step = f"iteration-{len(model.history) + 1:06d}"
    model = model.refined(matrix, partial(write_table, path=f"{state.path}/{step}"))
    state.once(
        step,
        lambda: [
            step,
            model.terms.n_rows,
            model.terms.n_bytes,
            model.totals,
            model.history,
        ],
    )
    return model


def fit_topics(
    matrix: DataFrame,
    vocabulary: Sized,
    n_topics: int = N_TOPICS,
    max_iterations: int = MAX_ITERATIONS,
    tolerance: float = TOLERANCE,
    mixture_steps: int = MIXTURE_STEPS,
    seed: int = DEFAULT_SEED,
    state: Progress | None = None,
    warm_start: DataFrame | None = None,
) -> TopicModel:
    """Fit an LDA model to a materialized `doc_term_matrix`, with both priors set to 1 / `n_topics`.

    Training stops once the relative improvement in token log-likelihood is at most `tolerance`. The
    iteration count is logged, as a warning if `max_iterations` is reached before convergence.

    If `state` is given, every iteration is checkpointed there and training resumes from the latest checkpoint; older
    ones are never read. A new fit is initialized from the `topic_terms` in `warm_start`, or else from random songs.
    """
    if checkpoint := state and state.last("iteration-"):
        step, n_rows, n_bytes, totals, history = checkpoint
        terms = Sized(
            matrix.sparkSession.read.parquet(f"{state.path}/{step}"),
            n_rows,
            n_bytes,
            {"totals": totals},
        )
    elif warm_start is not None:
        terms = _warm_start_terms(warm_start, vocabulary, n_topics)
        history = ()
    else:
        terms = _init_terms(matrix, vocabulary, n_topics, seed)
        history = ()
    model = TopicModel(
        terms, terms.metrics["totals"], 1 / n_topics, mixture_steps, tuple(history)
    )
    while (
        vocabulary.n_rows
        and not model.has_converged(tolerance)
        and len(model.history) < max_iterations
    ):
        model = (
            _refine_and_checkpoint(model, matrix, state)
            if state
            else model.refined(matrix)
        )
    converged = model.has_converged(tolerance) or not vocabulary.n_rows
    level, outcome = (
        (logging.INFO, "converged")
        if converged
        else (logging.WARNING, "had not converged")
    )
    logging.getLogger(__name__).log(
        level, "The topics %s after %d iterations.", outcome, len(model.history)
    )
    return model


def topic_model_stats(
    mixtures: DataFrame, vocabulary: Sized, n_topics: int
) -> DataFrame:
    """Return one row of fit metrics for `mixtures`, including the perplexity of a unigram baseline."""
    n = col("n")
    entropy = vocabulary.frame.agg(
        log(F.sum(n)) - F.sum(n * log(n)) / F.sum(n)
    ).scalar()
    totals = mixtures.agg(
        lit(n_topics).alias("n_topics"),
        count("*").alias("n_songs"),
        lit(vocabulary.n_rows).cast("bigint").alias("n_terms"),
        coalesce(F.sum("n_tokens"), lit(0)).alias("n_tokens"),
        F.sum("log_likelihood").alias("log_likelihood"),
        exp(-F.sum("log_likelihood") / F.sum("n_tokens")).alias("perplexity"),
    )
    return totals.withColumn("baseline_perplexity", exp(entropy))


def infer_mixtures(bag: DataFrame, topic_terms: DataFrame, topics: Sized) -> DataFrame:
    """Run `TopicModel.mixtures` with stored topics, in `numbered_topics` order. Unknown tokens are ignored."""
    shares = skew_safe_join(relative_importance(topic_terms), topics, ["topic_id"])
    positions = F.slice(sequence(lit(0), lit(topics.n_rows)), 1, topics.n_rows)
    by_term = term_weights(
        shares.selectExpr("position AS topic_id", "term", "share AS weight"), positions
    )
    weights = F.transform("weights", lambda share: coalesce(share, lit(0.0))).alias(
        "weights"
    )
    terms = assign_token_ids(
        by_term.select(col("term").alias("token"), weights), ["token"]
    )
    return TopicModel(terms, totals=[1.0] * topics.n_rows, prior=0.0).mixtures(
        doc_term_matrix(bag, terms)
    )


def topic_proportions(mixtures: DataFrame, topics: Sized, *keep_cols: str) -> DataFrame:
    """Explode `mixtures` to one row per song and topic, with `keep_cols`, `topic_id` and `proportion`."""
    exploded = mixtures.select(
        *keep_cols, posexplode("proportions").alias("position", "proportion")
    )
    return skew_safe_join(exploded, topics, ["position"]).select(
        *keep_cols, "topic_id", "proportion"
    )
