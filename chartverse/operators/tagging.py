"""Part-of-speech tagging by lexicon lookup or by suffix rules learned from the lexicon."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    count_if,
    desc,
    desc_nulls_last,
    explode,
    length,
    lit,
    pmod,
    posexplode,
    right,
    when,
)

from chartverse.functions.seeded import DEFAULT_SEED, seeded_hash
from chartverse.operators import content
from chartverse.operators.joins import skew_safe_join
from chartverse.operators.ordering import first_per_group
from chartverse.operators.sizing import measure

DEFAULT_TAG = "NN"


def tag_tokens(
    lines: DataFrame, lexicon: DataFrame, default_tag: str = DEFAULT_TAG
) -> DataFrame:
    """Tokenize `lines` and add each token's `pos_tag` and an `in_lexicon` flag."""
    words = content.tokens(lines.filter(col("line_lyrics") != ""))
    return skew_safe_join(words, measure(lexicon), ["token"], "left").select(
        *words.columns,
        coalesce("pos_tag", lit(default_tag)).alias("pos_tag"),
        col("pos_tag").isNotNull().alias("in_lexicon"),
    )


def _suffixes(token: Column, max_length: int) -> Column:
    """Return the suffixes of `token` up to `max_length` characters, including the empty suffix all words share."""
    return array_distinct(array(*(right(token, lit(n)) for n in range(max_length + 1))))


def _fit_suffix_rules(examples: DataFrame, n_folds: int) -> DataFrame:
    """Return the most frequent out-of-fold tag and its confidence for each fold and suffix.

    Confidence is the tag's relative frequency, smoothed by adding 3 to the denominator so that a long suffix
    seen once doesn't outrank a short one seen a hundred times. Fold `n_folds` is trained on all examples.
    """
    counts = examples.groupBy("ending", "known_tag").agg(
        array(*(count_if(col("fold") != fold) for fold in range(n_folds + 1))).alias(
            "by_fold"
        )
    )
    fold_counts = counts.select(
        "ending", "known_tag", posexplode("by_fold").alias("fold", "n")
    ).filter("n > 0")
    confidence = col("n") / (F.sum("n").over(Window.partitionBy("fold", "ending")) + 3)
    rules = fold_counts.select(
        "fold",
        "ending",
        col("known_tag").alias("guessed_tag"),
        confidence.alias("confidence"),
    )
    return first_per_group(
        rules, ["fold", "ending"], [desc("confidence"), "guessed_tag"]
    )


def predict_tags(
    words: DataFrame,
    lexicon: DataFrame,
    n_folds: int = 10,
    max_suffix_length: int = 5,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Predict a `guessed_tag` for each distinct `token` in `words` or the lexicon, alongside its `known_tag`.

    Each word gets the tag of its highest-confidence suffix. Lexicon words are split into folds and predicted
    from the other folds only, so comparing the two columns gives the cross-validated accuracy on unseen words.
    """
    tokens = words.join(
        lexicon.withColumnRenamed("pos_tag", "known_tag"), "token", "full"
    )

    def with_fold_and_suffixes(df: DataFrame) -> DataFrame:
        hashed_fold = pmod(seeded_hash(seed, "fold", "token"), lit(n_folds))
        fold = (
            when(col("known_tag").isNull(), n_folds).otherwise(hashed_fold).cast("int")
        )
        return df.withColumns(
            {
                "fold": fold,
                "ending": explode(_suffixes(col("token"), max_suffix_length)),
            }
        )

    rules = measure(
        _fit_suffix_rules(
            with_fold_and_suffixes(lexicon.withColumnRenamed("pos_tag", "known_tag")),
            n_folds,
        )
    )
    matches = skew_safe_join(
        with_fold_and_suffixes(tokens), rules, ["fold", "ending"], "left"
    )
    best_matches = first_per_group(
        matches, ["token"], [desc_nulls_last("confidence"), length("ending").desc()]
    )
    # The fallback is only needed when the whole lexicon falls into one fold, leaving its words with no rule.
    predicted_tag = coalesce("guessed_tag", lexicon.agg(F.min("pos_tag")).scalar())
    return best_matches.select("token", "known_tag", predicted_tag.alias("guessed_tag"))
