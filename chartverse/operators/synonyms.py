"""Reduce a vocabulary by mapping out-of-vocabulary words to the nearest vocabulary word, if one is close enough."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    explode,
    lit,
    min_by,
    posexplode,
    sort_array,
    when,
)

from chartverse.functions.text import NO_MATCH, PLACEHOLDER, is_word, split_tokens
from chartverse.operators.joins import skew_safe_join
from chartverse.operators.search import nearest_words
from chartverse.operators.sizing import Sized, measure
from chartverse.operators.vocabulary import KEPT_WORDS, kept_words, word_counts
from chartverse.scratch import materialize, store

# Number of nearest neighbours to search for an in-vocabulary replacement.
NEIGHBORS = 100


def _replacements(
    counts: DataFrame, index: Sized, vocab_size: int, top_n: int
) -> Sized:
    """Map vocabulary words to themselves, and others to the nearest vocabulary word among their `top_n` neighbours."""
    vocab = measure(kept_words(counts, vocab_size))
    neighbors = nearest_words(
        skew_safe_join(counts, vocab, ["word"], "left_anti"), index, top_n
    )
    synonyms = (
        skew_safe_join(neighbors, vocab.select("word AS neighbor"), ["neighbor"])
        .groupBy("word")
        .agg(
            min_by("neighbor", "neighbor_rank").alias("replacement"),
            F.min("neighbor_rank").alias("neighbor_rank"),
        )
    )
    return measure(
        synonyms.unionByName(
            vocab.frame.withColumn("replacement", col("word")), allowMissingColumns=True
        )
    )


def _outcome() -> Column:
    return (
        when(col("replacement").isNull(), "no_match")
        .when(col("neighbor_rank").isNull(), "kept")
        .otherwise("similar")
    )


def replace_with_similar(
    counts: DataFrame,
    index: Sized,
    vocab_size: int = KEPT_WORDS,
    top_n: int = NEIGHBORS,
) -> DataFrame:
    """Return each word from `word_counts` with its `replacement` and `outcome` (`kept`, `similar` or `no_match`).

    Neighbours are ranked over the whole index, not just the vocabulary, so a word whose neighbours
    are all rare gets no match instead of an unrelated one.
    """
    counts = materialize(counts)
    return counts.join(
        _replacements(counts, index, vocab_size, top_n).hinted(), "word", "left"
    ).select(
        "word",
        coalesce("replacement", lit(NO_MATCH)).alias("replacement"),
        _outcome().alias("outcome"),
        "neighbor_rank",
    )


def model_tokens(
    prepared: DataFrame,
    index: Sized,
    vocab_size: int = KEPT_WORDS,
    top_n: int = NEIGHBORS,
) -> DataFrame:
    """Build model input tokens, replacing out-of-vocabulary words with a synonym or, failing that, the placeholder."""
    texts = store(prepared.drop("lyrics", "n_pieces"), "prepared")
    song_cols = texts.drop("prepped").columns
    replacements = _replacements(
        materialize(word_counts(texts)), index, vocab_size, top_n
    )
    words = texts.select(
        *song_cols, posexplode(split_tokens(col("prepped"))).alias("token_num", "word")
    )
    token = coalesce("replacement", lit(PLACEHOLDER))
    return skew_safe_join(words, replacements, ["word"], "left").select(
        *song_cols, "token_num", token.alias("token")
    )


def coverage(
    prepared: DataFrame,
    catalog: DataFrame,
    index: Sized,
    vocab_size: int = KEPT_WORDS,
    top_n: int = NEIGHBORS,
) -> DataFrame:
    """Count the word occurrences per decade that are kept, replaced by a synonym, or mapped to the placeholder."""
    # The vocabulary counts each text once, but decade totals count it once per catalog row with that song id.
    # Grouping by each text's list of decades yields both counts in a single pass over the words.
    decades = catalog.groupBy("song_id").agg(
        sort_array(collect_list("song_decade")).alias("decades")
    )
    counts = materialize(
        word_counts(
            prepared.select("song_id", "prepped").join(decades, "song_id", "left"),
            "decades",
        )
    )
    replacements = _replacements(
        counts.groupBy("word").agg(F.sum("n").alias("n")), index, vocab_size, top_n
    )
    words = counts.filter(is_word(col("word"))).withColumn(
        "song_decade", explode("decades")
    )
    outcome_counts = [
        F.sum(when(_outcome() == name, col("n")).otherwise(0)).alias(f"n_{name}")
        for name in ("kept", "similar", "no_match")
    ]
    totals = words.join(replacements.hinted(), "word", "left").groupBy("song_decade")
    totals = totals.agg(F.sum("n").alias("n_words"), *outcome_counts)
    return totals.withColumn(
        "coverage", (col("n_kept") + col("n_similar")) / col("n_words")
    )
