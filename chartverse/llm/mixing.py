"""Mix sources to target weights using Pareto order sampling (Rosén, 1997).

Each document gets an expected number of copies such that its source's expected word count equals the target.
The integer part is guaranteed, and the fractional part is the probability of one extra copy. Documents are
ranked by random odds divided by the odds of that probability, and a fixed number with the smallest ranks are
selected. A fixed-size sample has a stable word count only if its documents are of similar length, so sampling
is stratified by source and narrow length class.

Only one cutoff rank per stratum is joined back to the documents, so texts are read twice but not shuffled.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode_outer,
    floor,
    greatest,
    inline,
    least,
    lit,
    log1p,
    log2,
    regexp_count,
    sort_array,
    struct,
    try_divide,
    try_element_at,
    when,
)

from chartverse.functions.seeded import DEFAULT_SEED, seeded_uniform
from chartverse.llm.documents import WHITESPACE, text_or_empty, with_struct_fields
from chartverse.llm.expressions import index_range, literal_array
from chartverse.operators.joins import skew_safe_join
from chartverse.operators.ordering import with_positions
from chartverse.operators.sizing import Sized, measure
from chartverse.scratch import materialize

MIX_COLUMNS = ("size", "source_size", "target", "taken", "copies")

_CLASSES_PER_DOUBLING = 4
_STRATUM = ["source_key", "length_class"]


def cyclic_weights(docs: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """Return (`source`, `weight`) by cycling through `pattern` over the sources in code point order, nulls last."""
    sources = with_positions(
        measure(docs.select("source").distinct()), [asc_nulls_last("source")]
    ).frame
    weight = literal_array(pattern, "double")[
        (col("position") % len(pattern)).cast("int")
    ]
    return sources.select("source", weight.alias("weight"))


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    *,
    share: float = 1.0,
    max_copies: int = 3,
    preference: Column | None = None,
    seed: int = DEFAULT_SEED,
) -> "Mix":
    """Compute how many copies of each document to sample for the given (`source`, `weight`) rows.

    Sizes are word counts. A budget of `share` of all words is allocated to the sources by weight. Each target is
    capped at `max_copies` times its source's size, and the excess is redistributed by weight. Null is treated as
    a regular source, and sources without a weight are not sampled. Within a source, expected copies are
    proportional to `preference`, flattened as needed to respect `max_copies`. `preference` must be finite, counts
    as 0 where null or negative, and defaults to ln(1 + size), which favours full documents over fragments.

    Texts without words are never sampled. Rows with the same `doc_id` and text all count toward their source,
    tie in the ranking, and get the same number of copies. The result is deterministic for a given seed, regardless
    of row order or partitioning. Long texts are counted and sampled whole, and empty input gives an empty mix.
    Other columns are preserved, except that the report overwrites any that share a name with a result column.
    """
    if share < 0 or max_copies < 1:
        raise ValueError(
            "A mix needs a share of 0 or more, and must allow one copy at least."
        )
    annotated = docs.select(
        struct("*").alias("doc"),
        _source_key(),
        regexp_count(text_or_empty(), lit(f"[^{WHITESPACE}]+"))
        .cast("bigint")
        .alias("size"),
        seeded_uniform(seed, "mix", "doc_id", "text").alias("draw"),
        greatest(lit(preference).cast("double"), lit(0.0)).alias("preference"),
    )
    if preference is None:
        annotated = annotated.withColumn("preference", log1p("size"))

    doc_stats = materialize(annotated.drop("doc"))
    sources = _compute_source_targets(doc_stats, weights, share, max_copies)
    cutoffs = _compute_rank_cutoffs(
        _with_sampling_probabilities(doc_stats, sources, max_copies)
    )
    ranked = skew_safe_join(
        _with_sampling_probabilities(annotated, sources, max_copies),
        cutoffs,
        _STRATUM,
        "left",
    )
    copies = col("certain") + when(col("rank") <= col("cutoff"), 1).otherwise(0)
    return Mix(ranked.withColumns({"copies": copies, "taken": copies * col("size")}))


class Mix:
    """The result of `mix_sources`."""

    def __init__(self, decisions: DataFrame):
        self._decided = decisions

    def report(self) -> DataFrame:
        """Return each document with its `size`, `copies`, words `taken`, and source's `source_size` and `target`."""
        return with_struct_fields(
            self._decided, struct(*MIX_COLUMNS), MIX_COLUMNS, keep="doc.*"
        )

    def documents(self) -> DataFrame:
        """Return the mixed corpus, with one unchanged row per sampled copy of each document."""
        # Use explode_outer because Spark infers a filter from an inner explode, which would recompute word counts.
        copy = explode_outer(index_range(col("copies"))).alias("copy")
        return (
            self._decided.select("doc", copy)
            .filter(col("copy").isNotNull())
            .select("doc.*")
        )


def _source_key() -> Column:
    """Build a null-safe join key from `source`."""
    return coalesce(concat(lit("="), "source"), lit("")).alias("source_key")


def _compute_source_targets(
    doc_stats: DataFrame, weights: DataFrame, share: float, max_copies: int
) -> Sized:
    """Compute each source's size, target, word-weighted mean preference and maximum preference."""
    totals = doc_stats.groupBy("source_key").agg(
        F.sum("size").alias("source_size"),
        try_divide(F.sum(col("size") * col("preference")), F.sum("size")).alias(
            "mean_preference"
        ),
        F.max("preference").alias("max_preference"),
    )
    source_weights = weights.groupBy(_source_key()).agg(
        F.max("weight").cast("double").alias("weight")
    )
    weighted = totals.join(source_weights, "source_key", "left").withColumn(
        "weight", greatest("weight", lit(0.0))
    )
    sources = measure(weighted, words="coalesce(sum(source_size), 0)")

    # Water-filling: each iteration fixes the sources that have hit their cap and redistributes the remaining budget.
    cap = col("source_size") * max_copies
    words_per_weight = 0.0
    prev_n_capped = -1
    while True:
        is_capped = cap < col("weight") * words_per_weight
        n_capped, capped_words, uncapped_weight = sources.frame.agg(
            count_if(is_capped),
            F.sum(when(is_capped, cap).otherwise(0)),
            F.sum(when(~is_capped, col("weight"))),
        ).first()
        if n_capped <= prev_n_capped or not uncapped_weight:
            return sources.reshaped(
                sources.frame.withColumn(
                    "target", least(cap, col("weight") * words_per_weight)
                )
            )
        prev_n_capped = n_capped
        words_per_weight = (
            share * sources.metrics["words"] - capped_words
        ) / uncapped_weight


def _with_sampling_probabilities(
    doc_stats: DataFrame, sources: Sized, max_copies: int
) -> DataFrame:
    """Add guaranteed copies (`certain`), extra-copy probability (`chance`), Pareto `rank` and `length_class`."""
    rate = try_divide("target", "source_size")
    lift = coalesce(try_divide("preference", "mean_preference") - 1, lit(0.0))
    max_lift = greatest(try_divide("max_preference", "mean_preference") - 1, lit(0.0))
    # A source's word-weighted mean lift is 0, so any slope keeps the expected word count on target.
    slope = least(rate, try_divide(max_copies - rate, max_lift))
    target_copies = least(F.round(rate + slope * lift, 9), lit(max_copies))

    joined = skew_safe_join(doc_stats, sources, ["source_key"], "left")
    expected, draw = col("expected"), col("draw")
    probability = expected - floor(expected)
    return joined.withColumn(
        "expected", when(col("size") > 0, target_copies).otherwise(0.0)
    ).withColumns(
        {
            "certain": floor(expected).cast("int"),
            "chance": probability,
            "rank": try_divide(draw / (1 - draw), probability / (1 - probability)),
            "length_class": floor(log2(col("size") + 1) * _CLASSES_PER_DOUBLING),
        }
    )


def _compute_sample_sizes(candidates: DataFrame) -> DataFrame:
    """Compute each stratum's sample size `n_taken` by rounding the sum of its inclusion probabilities.

    A source has at most 125 strata. They are rounded in descending order of length, and the accumulated
    rounding error, measured in words, is carried into the next stratum.
    """
    strata = candidates.groupBy(*_STRATUM).agg(
        count("*").alias("n_rows"),
        F.sum("chance").alias("chances"),
        (F.sum(col("chance") * col("size")) / F.sum("chance")).alias("mean_size"),
    )
    schema = "struct<length_class: bigint, n_taken: bigint, owed: double>"

    def round_with_carry(acc: Column, stratum: Column) -> Column:
        budget = (
            coalesce(try_element_at(acc, lit(-1)).owed, lit(0.0))
            + stratum.chances * stratum.mean_size
        )
        n_taken = least(
            greatest(floor(F.round(budget / stratum.mean_size, 6) + 0.5), lit(0)),
            stratum.n_rows,
        )
        return concat(
            acc,
            array(
                struct(
                    stratum.length_class, n_taken, budget - n_taken * stratum.mean_size
                ).cast(schema)
            ),
        )

    longest_first = sort_array(
        collect_list(struct("length_class", "n_rows", "chances", "mean_size")), False
    )
    initial = array().cast(f"array<{schema}>")
    rounded = strata.groupBy("source_key").agg(
        aggregate(longest_first, initial, round_with_carry).alias("classes")
    )
    return rounded.select("source_key", inline("classes"))


def _compute_rank_cutoffs(scored: DataFrame) -> Sized:
    """Return the rank of the last sampled document per stratum. Ranking is distributed even within a stratum."""
    candidates = measure(
        scored.filter(col("chance") > 0).select(*_STRATUM, "size", "chance", "rank")
    )
    last = measure(
        _compute_sample_sizes(candidates.frame).select(
            *_STRATUM, (col("n_taken") - 1).alias("position")
        )
    )
    ranked = with_positions(
        candidates.select(*_STRATUM, "rank"), ["rank"], by=_STRATUM
    ).frame
    return measure(
        ranked.join(last.hinted(), [*_STRATUM, "position"]).select(
            *_STRATUM, col("rank").alias("cutoff")
        )
    )
