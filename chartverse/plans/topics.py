"""Fit topic models on the songs, and inspect, export and apply stored topics."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_max, array_position, col

from chartverse.functions.seeded import DEFAULT_SEED
from chartverse.operators import lda, topics
from chartverse.operators.joins import require_empty
from chartverse.operators.lda import MAX_ITERATIONS, MIXTURE_STEPS, N_TOPICS, TOLERANCE
from chartverse.operators.sizing import Sized
from chartverse.operators.vocabulary import bag_vocab
from chartverse.plans.tokens import bag_of_words, token_vocabulary
from chartverse.scratch import materialize, new_folder, store
from chartverse.session import run_concurrently
from chartverse.sources.csv_tables import scan_written_csv, write_csv
from chartverse.sources.filesystem import fingerprint
from chartverse.sources.stores import Progress
from chartverse.sources.tables import read_table, small_table, table_path, write_table

__all__ = [
    "song_topic_inference",
    "song_topic_mixtures",
    "topic_matrix_export",
    "topic_model_build",
    "topic_model_stats",
    "topic_steering_weights",
    "topic_summaries",
    "topic_term_shares",
    "topic_top_terms",
    "topic_trends",
]


@dataclass(frozen=True)
class _FitResult:
    vocabulary: Sized
    topic_terms: DataFrame
    mixtures: DataFrame
    history: tuple[float, ...]


def _fit(term_counts: DataFrame, *options) -> _FitResult:
    """Fit a topic model on a persisted bag of words, passing `options` to `fit_topics`."""
    vocab = bag_vocab(term_counts)
    matrix = materialize(lda.doc_term_matrix(term_counts, vocab).drop("n_terms"))
    model = lda.fit_topics(matrix, vocab, *options)
    return _FitResult(
        vocab, model.topic_terms(vocab), model.mixtures(matrix), model.history
    )


def topic_model_build(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    n_topics: int = N_TOPICS,
    max_iterations: int = MAX_ITERATIONS,
    tolerance: float = TOLERANCE,
    mixture_steps: int = MIXTURE_STEPS,
    seed: int = DEFAULT_SEED,
    warm_start: str = "",
) -> DataFrame:
    """Fit a topic model on the songs and write its weights to `topic_terms.parquet` and the `topic_matrix` CSV.

    Also writes `bag_of_words`, `topic_descriptions`, `model_stats` and `fit_history` (log-likelihood per iteration).
    Iterations are checkpointed in `fit_state`, so a run that was interrupted or is given more iterations resumes
    from the last checkpoint. Changing the input, `n_topics`, `mixture_steps` or `seed` starts a new fit.

    `warm_start` is another directory containing `topic_terms` from a previous fit. A warm start converges in fewer
    iterations after songs are added, and preserves the topic order so that existing labels remain valid.
    """
    out_dir = out_dir or new_folder(spark, "topic_model_build")
    term_counts = write_table(bag_of_words(spark, data_dir), f"{out_dir}/bag_of_words")
    input_paths = [
        table_path(data_dir, "song_tokens"),
        *[table_path(warm_start, "topic_terms")] * bool(warm_start),
    ]
    progress = Progress(
        spark,
        f"{out_dir}/fit_state/{fingerprint(spark, *input_paths)}-{n_topics}-{mixture_steps}-{seed}",
    )
    initial_terms = read_table(spark, warm_start, "topic_terms") if warm_start else None
    fit = _fit(
        term_counts,
        n_topics,
        max_iterations,
        tolerance,
        mixture_steps,
        seed,
        progress,
        initial_terms,
    )
    history = small_table(
        spark, list(enumerate(fit.history, 1)), "iteration int, log_likelihood double"
    )
    terms, mixtures, _ = run_concurrently(
        spark,
        lambda: write_table(
            topics.relative_importance(fit.topic_terms),
            f"{out_dir}/topic_terms.parquet",
        ),
        lambda: materialize(fit.mixtures),
        lambda: write_table(history.coalesce(1), f"{out_dir}/fit_history"),
    )
    run_concurrently(
        spark,
        lambda: write_csv(
            topics.topics_to_matrix(terms, range(n_topics)), f"{out_dir}/topic_matrix"
        ),
        lambda: write_table(
            topics.describe_topics(terms, mixtures), f"{out_dir}/topic_descriptions"
        ),
        lambda: write_table(
            lda.topic_model_stats(mixtures, fit.vocabulary, n_topics),
            f"{out_dir}/model_stats",
        ),
    )
    return terms


def song_topic_mixtures(
    spark: SparkSession,
    data_dir: str,
    *,
    n_topics: int = N_TOPICS,
    max_iterations: int = MAX_ITERATIONS,
    tolerance: float = TOLERANCE,
    mixture_steps: int = MIXTURE_STEPS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Fit a topic model and return each song's topic mixture."""
    fit = _fit(
        store(bag_of_words(spark, data_dir)),
        n_topics,
        max_iterations,
        tolerance,
        mixture_steps,
        seed,
    )
    top_topic = array_position("proportions", array_max("proportions")) - 1
    return fit.mixtures.select(
        "song_id", "n_tokens", "proportions", top_topic.alias("top_topic")
    )


def topic_summaries(
    spark: SparkSession,
    data_dir: str,
    *,
    n_topics: int = N_TOPICS,
    max_iterations: int = MAX_ITERATIONS,
    tolerance: float = TOLERANCE,
    mixture_steps: int = MIXTURE_STEPS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Fit a topic model and return each topic's top terms and prevalence for manual labelling."""
    fit = _fit(
        store(bag_of_words(spark, data_dir)),
        n_topics,
        max_iterations,
        tolerance,
        mixture_steps,
        seed,
    )
    return topics.describe_topics(fit.topic_terms, fit.mixtures)


def topic_model_stats(
    spark: SparkSession,
    data_dir: str,
    *,
    n_topics: int = N_TOPICS,
    max_iterations: int = MAX_ITERATIONS,
    tolerance: float = TOLERANCE,
    mixture_steps: int = MIXTURE_STEPS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Fit a topic model and report its goodness of fit against a unigram baseline."""
    fit = _fit(
        store(bag_of_words(spark, data_dir)),
        n_topics,
        max_iterations,
        tolerance,
        mixture_steps,
        seed,
    )
    return lda.topic_model_stats(fit.mixtures, fit.vocabulary, n_topics)


def topic_term_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each term's share of the total weight of its stored topic."""
    return topics.relative_importance(read_table(spark, data_dir, "topic_terms"))


def topic_top_terms(
    spark: SparkSession, data_dir: str, *, k: int = topics.TOP_TERMS
) -> DataFrame:
    """Return the top `k` terms of each stored topic, with the topic's manually assigned labels."""
    top_terms = topics.top_terms(read_table(spark, data_dir, "topic_terms"), k)
    return topics.with_label_lists(
        top_terms, read_table(spark, data_dir, "topic_labels")
    )


def topic_matrix_export(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the stored topics to the `topic_matrix` CSV, one column per topic, and validate the round trip."""
    path = f"{out_dir or new_folder(spark, 'topic_matrix_export')}/topic_matrix"
    terms = read_table(spark, data_dir, "topic_terms")
    pivoted = topics.topics_to_matrix(terms, topics.exported_topics(terms))
    write_csv(pivoted, path)
    matrix = scan_written_csv(spark, path, pivoted.schema)
    restored = topics.matrix_to_topics(matrix).withColumnRenamed("weight", "restored")
    joined = terms.join(restored, ["topic_id", "term"], "full")
    require_empty(
        joined.filter(~col("weight").eqNullSafe(col("restored"))),
        "The export must restore every weight",
    )
    return topics.matrix_rows(matrix)


def topic_steering_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align each labelled topic with the model vocabulary and smooth its weights for steering."""
    terms = read_table(spark, data_dir, "topic_terms")
    labels = read_table(spark, data_dir, "topic_labels")
    return topics.topic_weights(terms, token_vocabulary(spark, data_dir), labels)


def _stored_mixtures(spark: SparkSession, data_dir: str) -> tuple[DataFrame, Sized]:
    terms = read_table(spark, data_dir, "topic_terms")
    topic_ids = topics.numbered_topics(terms)
    return (
        lda.infer_mixtures(bag_of_words(spark, data_dir), terms, topic_ids),
        topic_ids,
    )


def song_topic_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each song's topic mixture from the stored topics without refitting the model."""
    mixtures, topic_ids = _stored_mixtures(spark, data_dir)
    return lda.topic_proportions(mixtures, topic_ids, "song_id")


def topic_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the prevalence of each labelled topic by decade and gender."""
    group_cols = ["song_decade", "gender"]
    mixtures, topic_ids = _stored_mixtures(spark, data_dir)
    songs = mixtures.join(
        topics.song_groups(read_table(spark, data_dir, "song_tokens"), group_cols),
        "song_id",
    )
    return topics.label_trends(
        lda.topic_proportions(songs, topic_ids, *group_cols),
        read_table(spark, data_dir, "topic_labels"),
        group_cols,
    )
