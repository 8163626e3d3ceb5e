"""Exact edit-distance join on names, using q-gram prefix filtering (Xiao, Wang and Lin 2008).

A single edit changes at most q of a name's overlapping q-grams. Given a global q-gram ordering, two names within
d edits therefore share one of their first q * d + 1 q-grams, at positions at most d apart. Q-grams are ordered by
the number of pairs they would produce, so the most frequent are never used as join keys. Candidate pairs are
then verified by computing their edit distance.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    call_function,
    ceil,
    col,
    concat,
    explode,
    expr,
    floor,
    greatest,
    length,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode_outer,
    row_number,
    sequence,
    size,
    split,
    transform,
    xxhash64,
)

from chartverse.functions.columns import with_pushdown_barrier
from chartverse.operators.sizing import Sized, measure
from chartverse.scratch import materialize

# Two names match if they differ by at most one edit per this many characters of the longer name.
CHARS_PER_EDIT = 5

_TILE_NAMES = 1000
# Comparing a name directly with this many others is cheaper than shuffling its q-grams.
_SMALL_GROUP_THRESHOLD = 16


def _grams(names: DataFrame, within: Sequence[str], q: int) -> DataFrame:
    """Explode each padded name into a hashed `gram` per position (`place`), with a 64-bit `letters` bitmask."""
    padded = concat(lit("^" * (q - 1)), "name", lit("$" * (q - 1)))
    encoded = with_pushdown_barrier(
        names,
        "points",
        transform(split(padded, ""), lambda character: F.ascii(character)),
    )
    one = lit(1).cast("bigint")
    char_mask = aggregate(
        "points",
        one - 1,
        lambda acc, code: acc.bitwiseOR(call_function("shiftleft", one, code)),
    )
    positions = sequence(lit(0), size("points") - q)
    grams = transform(
        positions,
        lambda pos: xxhash64(*within, *(col("points")[pos + i] for i in range(q))),
    )
    features = encoded.select(
        "name_id",
        "is_left",
        length("name").alias("length"),
        char_mask.alias("letters"),
        grams,
    )
    features = features.toDF(*features.columns[:-1], "grams")
    return features.select("*", posexplode_outer("grams").alias("place", "gram")).drop(
        "grams"
    )


def _build_qgram_prefixes(
    names: DataFrame, within: Sequence[str], chars_per_edit: int
) -> DataFrame:
    """Return the prefix q-grams used as each name's join keys, with their counts `n_left` and `n_right`."""
    q = min(3, chars_per_edit - 1)
    grams = materialize(_grams(names, within, q))
    counts = grams.groupBy("gram").agg(
        expr("count_if(is_left) AS n_left"), expr("count_if(!is_left) AS n_right")
    )
    # A matching name may be longer than this one by up to one character per edit.
    n_pairs = col("n_left") * col("n_right")
    max_edits = floor(col("length") / (chars_per_edit - 1))
    rank = row_number().over(
        Window.partitionBy("name_id").orderBy(
            n_pairs.asc_nulls_first(), "gram", "place"
        )
    )
    ranked = grams.join(
        measure(counts.filter(n_pairs > 0)).among_many(), "gram", "left"
    ).withColumn("rank", rank)
    prefixes = ranked.filter((col("rank") <= q * max_edits + 1) & (n_pairs > 0))
    return materialize(
        prefixes.join(names.select("name_id", "name", *within).hint("merge"), "name_id")
    )


def _assign_join_tiles(
    prefixes: DataFrame, within: Sequence[str], this_side: str, other_side: str
) -> DataFrame:
    """Prepare one side of the join, splitting the pairs of each frequent q-gram into tiles of bounded size."""

    def n_tiles(side: str) -> Column:
        return ceil(col(f"n_{side}") / _TILE_NAMES)

    return prefixes.filter(col("is_left") == (this_side == "left")).select(
        "gram",
        pmod(xxhash64("name_id"), n_tiles(this_side)).alias(f"{this_side}_tile"),
        explode(sequence(lit(0), n_tiles(other_side) - 1)).alias(f"{other_side}_tile"),
        *(
            col(name).alias(f"{this_side}_{name}")
            for name in (*within, "name", "length", "letters", "place")
        ),
    )


def candidate_pairs(
    names: DataFrame,
    within: Sequence[str],
    chars_per_edit: int,
    condition: str = "true",
) -> DataFrame:
    """Return all name pairs that may be within their edit `limit`. `names` must have `name_id` and `is_left`.

    The number of pairs can grow quadratically with the number of names, so `condition` is applied at the join,
    before any pair is materialized or shuffled.
    """
    prefixes = _build_qgram_prefixes(names, within, chars_per_edit)
    # Force a sort-merge join: Spark's size estimates ignore the rows added by tiling, so it might broadcast a side.
    left = _assign_join_tiles(prefixes, within, "left", "right")
    right = _assign_join_tiles(prefixes, within, "right", "left").hint("merge")
    joined = left.join(right, ["gram", "left_tile", "right_tile"])
    with_limit = _with_edit_limit(joined, chars_per_edit)
    # Each edit changes the length and later positions by at most one, and the character mask by at most two bits.
    offset_filter = "greatest(abs(left_length - right_length), abs(left_place - right_place)) <= `limit`"
    prefilter = (
        f"{offset_filter} AND bit_count(left_letters ^ right_letters) <= 2 * `limit`"
    )
    candidates = with_limit.filter(
        f"CASE WHEN {prefilter} THEN {condition} ELSE false END"
    )
    output_columns = (
        f"{side}_{column}" for side in ("left", "right") for column in (*within, "name")
    )
    return candidates.select(*output_columns, "limit").distinct()


def assign_name_ids(
    left: DataFrame, right: DataFrame, within: Sequence[str] = ()
) -> Sized:
    """Materialize the distinct non-empty names of both sides, adding `name_id` and `is_left`."""
    sides = (
        df.select(*within, "name", lit(i == 0).alias("is_left"))
        for i, df in enumerate((left, right))
    )
    names = DataFrame.union(*sides).filter(col("name") != "").dropna().distinct()
    return measure(names.withColumn("name_id", monotonically_increasing_id()))


def _with_edit_limit(pairs: DataFrame, chars_per_edit: int) -> DataFrame:
    return pairs.withColumn(
        "limit", (greatest("left_length", "right_length") / chars_per_edit).cast("int")
    )


def _find_candidates_in_groups(
    names: DataFrame, within: Sequence[str], chars_per_edit: int, condition: str
) -> DataFrame:
    """Find candidate pairs per `within` group, comparing all pairs directly if either side has few names."""
    group_sizes = names.groupBy(*within).agg(
        expr("least(count_if(is_left), count_if(!is_left)) AS n_names")
    )
    large_groups = measure(
        group_sizes.filter(col("n_names") > _SMALL_GROUP_THRESHOLD).drop("n_names")
    )
    small_group_names = (
        names.join(large_groups.among_many(), list(within), "left_anti")
        if large_groups.n_rows
        else names
    )

    def select_side(side: str) -> DataFrame:
        df = small_group_names.filter(col("is_left") == (side == "left")).withColumn(
            "length", length("name")
        )
        return df.selectExpr(
            *(f"{column} AS {side}_{column}" for column in (*within, "name", "length"))
        )

    same_group = expr(" AND ".join(f"left_{key} = right_{key}" for key in within))
    direct_pairs = _with_edit_limit(
        select_side("left").join(select_side("right").hint("merge"), same_group),
        chars_per_edit,
    )
    direct_pairs = direct_pairs.filter(condition).drop("left_length", "right_length")
    if not large_groups.n_rows:
        return direct_pairs
    large_group_names = names.join(large_groups.among_many(), list(within), "left_semi")
    return direct_pairs.unionByName(
        candidate_pairs(large_group_names, within, chars_per_edit, condition).filter(
            same_group
        )
    )


def fuzzy_match_names(
    left: DataFrame,
    right: DataFrame,
    within: Sequence[str] = (),
    chars_per_edit: int = CHARS_PER_EDIT,
) -> DataFrame:
    """Fuzzy-join on `name`, returning the `within` columns, `left_name`, `right_name` and `distance` per match.

    The `within` columns must match exactly. `distance` is the Levenshtein distance in code points. Null and empty
    names never match, and repeated names are deduplicated.
    """
    if chars_per_edit < 3:
        raise ValueError(
            "Names that differ in more than every third character need not share a q-gram."
        )
    names = assign_name_ids(left, right, within)
    distance = "levenshtein(left_name, right_name, `limit`)"
    pairs = (_find_candidates_in_groups if within else candidate_pairs)(
        names.frame, within, chars_per_edit, f"{distance} >= 0"
    )
    keys = (f"left_{key} AS {key}" for key in within)
    return pairs.selectExpr(*keys, "left_name", "right_name", f"{distance} AS distance")
