"""Mine the top-scoring collocations per language using best-first branch and bound.

Given n words in a language, a phrase with count a that splits into a prefix and suffix with counts l and r scores
floor(1000 * a * n / (l * r)), taking the minimum over all splits. A suffix is at least as frequent as its phrase,
so floor(1000 * n / l) is an upper bound on the score of any extension of a prefix with count l. The shortest
prefix gives the tightest bound.

The *frontier* holds frequent phrases that have not been evaluated yet, starting with unigrams. Each pass over
the corpus scores the phrases with the highest bounds and adds their frequent extensions to the frontier.
Once a language has k results, any phrase whose bound is below the k-th score is pruned along with all of its
extensions. Phrases whose bound equals that score are kept because they could win the tie-break.
"""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_min,
    call_function,
    coalesce,
    col,
    collect_list,
    concat_ws,
    desc,
    element_at,
    lit,
    size,
    struct,
    transform,
    when,
)

from chartverse.llm.documents import text_or_empty
from chartverse.llm.groups import checkpoint_iteration, settle
from chartverse.llm.word_stream import AFTER, REST, WordStream, build_word_stream
from chartverse.operators.joins import skew_safe_join
from chartverse.operators.ordering import with_positions
from chartverse.operators.sizing import Sized, measure
from chartverse.scratch import materialize
from chartverse.sources.tables import small_table

UNKNOWN_LANGUAGE = "und"
SCHEMA = "lang string, rank bigint, phrase string, a bigint, l bigint, r bigint, n bigint, score bigint"

_BATCH_GROWTH = 8

_log = logging.getLogger(__name__)


def association_score(a: Column, n: Column, left: Column, right: Column) -> Column:
    """Compute floor(1000 * a * n / (left * right)). The result is exact for counts below 10**17."""
    a, n, left, right = (count.cast("decimal(17, 0)") for count in (a, n, left, right))
    return call_function("div", a * n * 1000, left * right)


def _build_unigram_frontier(stream: WordStream) -> DataFrame:
    """Build the initial frontier. Each phrase has `word_ids`, `counts` for its prefixes and itself, and a `bound`."""
    return skew_safe_join(stream.vocabulary.frame, stream.totals, ["lang"]).select(
        "lang",
        "n",
        association_score(lit(1), col("n"), col("count"), lit(1)).alias("bound"),
        col("word").alias("phrase"),
        array("word_id").alias("word_ids"),
        array("count").alias("counts"),
    )


def _extend_phrases(
    batch: Sized, context_df: DataFrame, stream: WordStream
) -> DataFrame:
    next_words_df = skew_safe_join(
        context_df.filter(col("side") == AFTER),
        stream.vocabulary.select("word_id AS item", "word"),
        ["item"],
    )
    return skew_safe_join(next_words_df, batch, ["position"]).select(
        "lang",
        "n",
        "bound",
        concat_ws(" ", "phrase", "word").alias("phrase"),
        array_append("word_ids", col("item")).alias("word_ids"),
        array_append("counts", col("count")).alias("counts"),
    )


def _drop_subsumed_phrases(
    batch: Sized, context_df: DataFrame, cover_percent: int
) -> DataFrame:
    """Drop phrases subsumed by a longer phrase and return the rest with their lowest-scoring split.

    Checking one-word extensions is sufficient: each is at least as frequent as any longer phrase containing it.
    """
    is_suffix = col("side") == REST
    phrase_count = element_at("counts", -1)
    context_stats_df = context_df.groupBy("position").agg(
        collect_list(when(is_suffix, struct("item", "count"))).alias("rests"),
        F.max(when(is_suffix, 0).otherwise(col("count"))).alias("longer"),
    )

    def score_split(suffix: Column) -> Column:
        left = element_at("counts", suffix["item"])
        right = suffix["count"]
        score = association_score(phrase_count, col("n"), left, right)
        return struct(
            score.alias("score"),
            suffix["item"].alias("k"),
            left.alias("l"),
            right.alias("r"),
        )

    phrases_df = context_stats_df.filter(size("rests") > 0).join(
        batch.hinted(), "position"
    )
    unsubsumed_df = phrases_df.filter(
        100 * col("longer") < cover_percent * phrase_count
    )
    scored_df = unsubsumed_df.withColumn(
        "cut", array_min(transform("rests", score_split))
    )
    return scored_df.select(
        "lang", "phrase", phrase_count.alias("a"), "cut.l", "cut.r", "n", "cut.score"
    )


def mine_collocations(
    docs_df: DataFrame,
    *,
    top_k: int = 2000,
    min_count: int = 100,
    max_words: int = 5,
    cover_percent: int = 100,
    max_batch: int = 1_000_000,
) -> DataFrame:
    """Return the `top_k` phrases per `lang` with 2 to `max_words` words and at least `min_count` occurrences.

    The output follows `SCHEMA`. Phrases never span punctuation or line breaks, and ASCII letters are lowercased.
    A phrase is dropped if a longer one within these limits covers at least `cover_percent` of its occurrences.
    Ties between splits go to the first split; ties between phrases are broken by descending count, then byte order.
    Each pass evaluates at most `max_batch` phrases, which limits the data broadcast and ranked without affecting
    the result.

    Null `lang` defaults to `und`, null and empty texts contribute no words, and duplicate rows are each counted.
    Other columns are ignored, and empty input produces an empty result. Each task tokenizes about 4 MiB of text at
    a time, using about ten times that in memory. Longer texts are split into passages at punctuation or line breaks.
    """
    if min(top_k, min_count, max_words - 1, max_batch) < 1:
        raise ValueError(
            "top_k, min_count and max_batch must be positive, and max_words at least 2."
        )
    texts_df = docs_df.select(
        coalesce("lang", lit(UNKNOWN_LANGUAGE)).alias("lang"),
        text_or_empty().alias("text"),
    )
    stream = build_word_stream(texts_df, min_count)
    frontier = settle(_build_unigram_frontier(stream))
    top_df = small_table(docs_df.sparkSession, [], SCHEMA)
    batch_size = min(top_k * stream.totals.n_rows, max_batch)
    while frontier.n_rows:
        _log.info(
            "Examining %d of %d phrases on the frontier.",
            min(batch_size, frontier.n_rows),
            frontier.n_rows,
        )
        # Sort by first-word frequency: within a language, a rarer first word gives a higher bound.
        queue_df = materialize(
            with_positions(frontier, [col("counts")[0], "word_ids"]).frame
        )
        batch = frontier.reshaped(queue_df.filter(col("position") < batch_size))
        phrases = (
            batch.frame.select("position", "word_ids")
            .toArrow()
            .sort_by("position")["word_ids"]
        )
        context_df = stream.surroundings(phrases.combine_chunks(), max_words)

        candidates = measure(
            top_df.drop("rank").unionByName(
                _drop_subsumed_phrases(batch, context_df, cover_percent)
            )
        )
        ranked = with_positions(
            candidates, [desc("score"), desc("a"), "phrase"], by=["lang"]
        )
        top_df = (
            ranked.frame.withColumn("rank", col("position") + 1)
            .filter(col("rank") <= top_k)
            .select(top_df.columns)
        )

        score_cutoffs = ranked.reshaped(
            top_df.filter(col("rank") == top_k).select("lang", "score")
        )
        pending_df = queue_df.filter(col("position") >= batch_size).select(
            *frontier.frame.columns
        )
        expanded_df = skew_safe_join(
            pending_df.unionByName(_extend_phrases(batch, context_df, stream)),
            score_cutoffs,
            ["lang"],
            "left",
        )
        frontier = checkpoint_iteration(
            expanded_df.filter("score IS NULL OR bound >= score").drop("score")
        )
        batch_size = min(batch_size * _BATCH_GROWTH, max_batch)
    return top_df
