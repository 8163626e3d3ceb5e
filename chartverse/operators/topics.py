"""Normalize, label and export a long-format topic table (`topic_id`, `term`, `weight`), and derive steering weights."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    get,
    lit,
    map_from_arrays,
    map_from_entries,
    posexplode,
    sequence,
    sort_array,
    sqrt,
    struct,
    transform,
    try_element_at,
)

from chartverse.operators.joins import skew_safe_join
from chartverse.operators.ordering import first_per_group, top_per_group, with_positions
from chartverse.operators.sequences import collect_in_order
from chartverse.operators.sizing import Sized, collect_at_most, measure
from chartverse.operators.vocabulary import decode_tokens

TOP_TERMS = 10

# The export has one column per topic plus the term column, and Spark reads at most 20,480 CSV columns.
MAX_EXPORTED_TOPICS = 20_479


def exported_topics(topic_terms: DataFrame) -> list[int]:
    """Return the distinct topic ids in ascending order, for use as export columns."""
    rows = collect_at_most(
        topic_terms.select("topic_id").distinct(),
        MAX_EXPORTED_TOPICS,
        "topics to export",
    )
    return sorted(row.topic_id for row in rows)


def numbered_topics(topic_terms: DataFrame) -> Sized:
    """Return each distinct `topic_id` with its zero-based `position` in ascending order."""
    indexed = with_positions(
        measure(topic_terms.select("topic_id").distinct()), ["topic_id"]
    )
    return indexed.select("topic_id", "position")


def relative_importance(topic_terms: DataFrame) -> DataFrame:
    """Add `share`, each weight divided by its topic's total weight."""
    return topic_terms.withColumn(
        "share", col("weight") / F.sum("weight").over(Window.partitionBy("topic_id"))
    )


def top_terms(topic_terms: DataFrame, k: int = TOP_TERMS) -> DataFrame:
    """Return the top `k` terms by weight for each topic, with `term_rank` and `share`."""
    ranked = top_per_group(
        relative_importance(topic_terms),
        ["topic_id"],
        [desc("weight"), "term"],
        k,
        "term_rank",
    )
    return ranked.select("topic_id", "term_rank", "term", "share")


def with_label_lists(topics: DataFrame, labels: DataFrame) -> DataFrame:
    """Add `label_list`, the sorted labels of each row's topic, or an empty array if it has none."""
    grouped = labels.groupBy("topic_id").agg(
        sort_array(collect_list("topic_label")).alias("label_list")
    )
    return topics.join(grouped, "topic_id", "left").withColumn(
        "label_list", coalesce("label_list", array())
    )


def describe_topics(
    topic_terms: DataFrame, mixtures: DataFrame, k: int = TOP_TERMS
) -> DataFrame:
    """Return each fitted topic's top terms, their shares, and the topic's mean proportion across songs."""
    terms = top_terms(topic_terms, k).groupBy("topic_id")
    terms = terms.agg(
        collect_in_order("term", "term_rank").alias("top_terms"),
        collect_in_order("share", "term_rank").alias("top_shares"),
    )
    proportions = mixtures.select(
        posexplode("proportions").alias("topic_id", "proportion")
    )
    return terms.join(
        proportions.groupBy("topic_id").agg(avg("proportion").alias("prevalence")),
        "topic_id",
    )


def term_weights(topic_terms: DataFrame, topic_ids: Column) -> DataFrame:
    """Return one row per `term`, with `weights` aligned to the `topic_ids` array. Missing weights are null."""
    by_topic = map_from_entries(collect_list(struct("topic_id", "weight")))
    weights = transform(
        topic_ids.cast("array<bigint>"),
        lambda topic_id: try_element_at("by_topic", topic_id),
    )
    return (
        topic_terms.groupBy("term")
        .agg(by_topic.alias("by_topic"))
        .select("term", weights.alias("weights"))
    )


def topics_to_matrix(topic_terms: DataFrame, topic_ids: Sequence[int]) -> DataFrame:
    """Pivot to wide format for export: `term_str`, then one column per topic, named by its id."""
    columns = [
        get("weights", index).alias(str(topic_id))
        for index, topic_id in enumerate(topic_ids)
    ]
    return term_weights(topic_terms, lit(list(topic_ids))).select(
        col("term").alias("term_str"), *columns
    )


def matrix_rows(matrix: DataFrame) -> DataFrame:
    """Combine the topic columns of a wide-format matrix into a single `weights` array."""
    return matrix.select(
        "term_str", array(*matrix.columns[1:]).cast("array<double>").alias("weights")
    )


def matrix_to_topics(matrix: DataFrame) -> DataFrame:
    """Unpivot the output of `topics_to_matrix` back to long format."""
    topic_ids = lit([int(name) for name in matrix.columns[1:]]).cast("array<bigint>")
    cells = explode(map_from_arrays(topic_ids, "weights")).alias("topic_id", "weight")
    unpivoted = matrix_rows(matrix).select(col("term_str").alias("term"), cells)
    return unpivoted.dropna(subset="weight").select("topic_id", "term", "weight")


def steer_weights(topic_terms: DataFrame) -> DataFrame:
    """Return `topic_id`, `token` and `steer_weight`. The square root keeps a topic from dominating generated text."""
    return topic_terms.select(
        "topic_id", col("term").alias("token"), sqrt("weight").alias("steer_weight")
    )


def topic_weights(
    topic_terms: DataFrame, vocabulary: Sized, labels: DataFrame
) -> DataFrame:
    """Return `steer_weights` for every label and vocabulary token, using 0 for tokens missing from the topic."""
    token_ids = F.slice(sequence(lit(0), lit(vocabulary.n_rows)), 1, vocabulary.n_rows)
    label_tokens = decode_tokens(
        labels.withColumn("token_id", explode(token_ids)), vocabulary
    )
    return label_tokens.join(
        steer_weights(topic_terms), ["topic_id", "token"], "left"
    ).select(
        "topic_label",
        "token",
        "topic_id",
        "token_id",
        coalesce("steer_weight", lit(0.0)).alias("steer_weight"),
        col("steer_weight").isNotNull().alias("has_weight"),
    )


def transfer_labels(
    labels: DataFrame, old_terms: DataFrame, new_terms: DataFrame
) -> DataFrame:
    """Map each old topic's labels to the most similar new `topic_id`, with the cosine similarity as `label_cosine`.

    The new topics must be dense (a weight for every term) and numbered from 0, as fitted topics are. Missing
    terms have weight 0, and ties are broken by lowest id.
    """

    def l2_normalize(terms: DataFrame, id_col: str, value_col: str) -> DataFrame:
        norm = sqrt(
            F.sum(col("weight") * col("weight")).over(Window.partitionBy("topic_id"))
        )
        return terms.select(
            col("topic_id").alias(id_col),
            "term",
            (col("weight") / norm).alias(value_col),
        )

    old = l2_normalize(old_terms.join(labels, "topic_id", "left_semi"), "old_id", "old")
    pairs = old.join(l2_normalize(new_terms, "topic_id", "new"), "term", "left").fillna(
        {"topic_id": 0, "new": 0.0}
    )
    similarities = pairs.groupBy("old_id", "topic_id").agg(
        F.sum(col("old") * col("new")).alias("label_cosine")
    )
    best_matches = first_per_group(
        similarities, ["old_id"], [desc("label_cosine"), "topic_id"]
    )
    remapped = skew_safe_join(
        labels.withColumnRenamed("topic_id", "old_id"),
        measure(best_matches),
        ["old_id"],
    )
    return remapped.select("topic_label", "topic_id", "label_cosine")


def song_groups(tokens: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return the values of the `by` columns from each song's first token."""
    groups = tokens.groupBy("song_id", *by).agg(F.min("token_num").alias("token_num"))
    return first_per_group(groups, ["song_id"], ["token_num"]).drop("token_num")


def label_trends(
    proportions: DataFrame, labels: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Return the song count and mean topic `proportion` for each group and label."""
    means = proportions.groupBy(*by, "topic_id").agg(
        count("*").alias("n_songs"), avg("proportion").alias("mean_proportion")
    )
    return means.join(labels, "topic_id").select(
        *by, "topic_label", "n_songs", "mean_proportion"
    )
