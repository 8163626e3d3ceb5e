"""Part-of-speech tagging with a hidden Markov model that tags out-of-vocabulary (OOV) words from their context.

Transition probabilities are estimated from adjacent lexicon words in all lines, and emission probabilities of
two-letter suffixes from the lexicon, both with add-one smoothing. Tasks then find each line's most likely tags
with the Viterbi algorithm. Lexicon words have fixed tags, so only the tags of OOV words are inferred.
"""

import itertools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, get, lit, posexplode, right

from chartverse.functions.text import split_literal
from chartverse.operators.joins import skew_safe_join
from chartverse.operators.sequences import collect_in_order
from chartverse.operators.sizing import Sized, measure
from chartverse.operators.tagging import tag_tokens
from chartverse.operators.vocabulary import assign_token_ids
from chartverse.scratch import store

SUFFIX_LENGTH = 2

# Tag sequences with scores within this tolerance are tied. The lexicographically smallest is selected.
TIE_TOLERANCE = 1e-9

# The model has one entry per (suffix, tag) and (previous tag, tag) pair, regardless of corpus size.
_MAX_MODEL_CELLS = 2**25
_SCORE_BATCH_SIZE = 2**22


def _suffix(token: Column | str) -> Column:
    return right(token, lit(SUFFIX_LENGTH))


@dataclass(frozen=True)
class _Codes:
    """Lookup tables that encode a token as its tag ID if it is in `words`, or otherwise as -2 minus its suffix ID.

    The code is -1 if the suffix is not in `endings` either. `tags` is sorted in ascending order.
    """

    tags: list[str]
    words: Sized
    endings: Sized

    @classmethod
    def of(cls, lexicon: DataFrame) -> "_Codes":
        tags, suffixes = (
            assign_token_ids(
                lexicon.select(column.alias("token")).distinct(), ["token"]
            )
            for column in (col("pos_tag"), _suffix("token"))
        )
        if tags.n_rows * (tags.n_rows + suffixes.n_rows) > _MAX_MODEL_CELLS:
            raise ValueError(
                f"A model of {tags.n_rows} tags and {suffixes.n_rows} endings does not fit into a task."
            )
        words = skew_safe_join(
            lexicon, tags.select("token AS pos_tag", "token_id AS code"), ["pos_tag"]
        )
        tag_names = sorted(row.token for row in tags.frame.collect())
        return cls(
            tag_names,
            measure(words.select("token", "code")),
            suffixes.select("token ending", "-2 - token_id other"),
        )

    def add_to(self, lines: DataFrame) -> DataFrame:
        """Add a `codes` column that encodes `tokens`. The other columns must uniquely identify each line."""
        if not (self.words.is_small and self.endings.is_small):
            keys = lines.drop("tokens").columns
            words = lines.select(*keys, posexplode("tokens").alias("place", "token"))
            words = skew_safe_join(
                words.withColumn("ending", _suffix("token")),
                self.words,
                ["token"],
                "left",
            )
            words, code = skew_safe_join(
                words, self.endings, ["ending"], "left"
            ), coalesce("code", "other", lit(-1))
            aggs = (
                collect_in_order("token", "place").alias("tokens"),
                collect_in_order(code, "place").alias("codes"),
            )
            return words.groupBy(*keys).agg(*aggs)
        broadcast_lookups = lines.sparkSession.sparkContext.broadcast(
            (self.words.to_arrow(), self.endings.to_arrow())
        )

        def encode(token_lists: pa.Array) -> pa.Array:
            (words, suffixes), tokens = broadcast_lookups.value, token_lists.flatten()
            lexicon_codes = words["code"].take(pc.index_in(tokens, words["token"]))
            suffix_indices = pc.index_in(
                pc.utf8_slice_codeunits(tokens, -SUFFIX_LENGTH), suffixes["ending"]
            )
            codes = (
                pc.coalesce(lexicon_codes, suffixes["other"].take(suffix_indices))
                .fill_null(-1)
                .combine_chunks()
            )
            return pa.ListArray.from_arrays(_list_offsets(token_lists), codes)

        return lines.withColumn("codes", arrow_udf(encode, "array<int>")("tokens"))


def _list_offsets(lists: pa.Array) -> np.ndarray:
    return np.append(0, np.cumsum(pc.list_value_length(lists).to_numpy()))


def _build_count_matrix(pairs: DataFrame, shape: tuple[int, int]) -> np.ndarray:
    """Build a dense matrix of occurrence counts from (row index, column index) pairs."""
    rows, columns, counts = (
        column.to_numpy()
        for column in pairs.groupBy(*pairs.columns).count().toArrow().columns
    )
    matrix = np.zeros(shape)
    matrix[rows, columns] = counts
    return matrix


@dataclass(frozen=True)
class HmmTagger:
    """Transition (`steps`) and emission log-probabilities, with one column per tag.

    `steps` has one row per previous tag, followed by a row for the start of a line.
    `emissions` has a row for unknown suffixes, followed by one row per known suffix.
    """

    steps: np.ndarray
    emissions: np.ndarray

    def best_tags(
        self, codes: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's tag ID and each line's score, for non-empty lines that start at `offsets`.

        Decoding is vectorised across lines, one OOV word per line at each step. A backward pass computes the best
        continuation score for each tag, then a forward pass selects the smallest tag within `TIE_TOLERANCE`.
        """
        line_ids = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
        is_first = np.diff(line_ids, prepend=-1) != 0
        is_last = np.diff(line_ids, append=-1) != 0
        oov_positions = np.flatnonzero(codes < 0)
        oov_ranks = np.arange(len(oov_positions)) - oov_positions.searchsorted(
            offsets[line_ids[oov_positions]]
        )
        oov_batches = np.split(
            oov_ranks.argsort(kind="stable"), np.cumsum(np.bincount(oov_ranks))
        )[:-1]

        backward_scores = self.emissions[-1 - codes[oov_positions]]
        transitions = self.steps[:-1]
        for batch in reversed(oov_batches):
            batch = batch[~is_last[oov_positions[batch]]]
            next_codes = codes[oov_positions[batch] + 1]
            backward_scores[batch[next_codes >= 0]] += transitions.T[
                next_codes[next_codes >= 0]
            ]
            backward_scores[batch[next_codes < 0]] += (
                transitions + backward_scores[batch[next_codes < 0] + 1, None]
            ).max(axis=2)

        tags = codes.copy()
        slack = np.full(len(offsets) - 1, TIE_TOLERANCE)
        for batch in oov_batches:
            positions = oov_positions[batch]
            scores = (
                self.steps[np.where(is_first[positions], -1, tags[positions - 1])]
                + backward_scores[batch]
            )
            score_gaps = scores.max(axis=1, keepdims=True) - scores
            tags[positions] = (score_gaps <= slack[line_ids[positions], None]).argmax(
                axis=1
            )
            slack[line_ids[positions]] -= score_gaps[
                np.arange(len(batch)), tags[positions]
            ]

        log_probs = self.steps[np.where(is_first, -1, np.roll(tags, 1)), tags]
        log_probs[oov_positions] += self.emissions[
            -1 - codes[oov_positions], tags[oov_positions]
        ]
        return tags, np.bincount(line_ids, log_probs)


def _fit_tagger(encoded: DataFrame, encoder: _Codes) -> HmmTagger:
    n_tags = len(encoder.tags)
    n_suffixes = encoder.endings.n_rows
    words = encoded.select("codes", posexplode("codes").alias("place", "code"))
    bigrams = words.select(
        coalesce(get("codes", col("place") - 1), lit(n_tags)).alias("earlier"), "code"
    )
    transitions = _build_count_matrix(
        bigrams.filter("earlier >= 0 AND code >= 0"), (n_tags + 1, n_tags)
    )
    word_suffixes = skew_safe_join(
        encoder.words.frame.withColumn("ending", _suffix("token")),
        encoder.endings,
        ["ending"],
    )
    emissions = _build_count_matrix(
        word_suffixes.selectExpr("-1 - other AS ending", "code"),
        (n_suffixes + 1, n_tags),
    )
    return HmmTagger(
        np.log((transitions + 1) / (transitions.sum(axis=1, keepdims=True) + n_tags)),
        np.log((emissions + 1) / (emissions.sum(axis=0) + n_suffixes)),
    )


def tag_by_context(lines: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Return the rows of `tag_tokens` with the most likely tags for OOV words, plus a `line_score` column.

    The score is the joint log-probability of the line's tags and its OOV suffixes. If the lexicon is empty, every
    word gets the default tag and a null score.
    """
    encoder = _Codes.of(lexicon)
    if not encoder.tags:
        return tag_tokens(lines, lexicon).withColumn(
            "line_score", lit(None).cast("double")
        )
    keys = lines.drop("line_lyrics").columns
    text = col("line_lyrics")
    encoded = store(
        encoder.add_to(
            lines.filter(text != "").select(
                *keys, split_literal(text, " ").alias("tokens")
            )
        ),
        "lines",
    )
    broadcast_tagger = lines.sparkSession.sparkContext.broadcast(
        _fit_tagger(encoded, encoder)
    )
    tag_names = pa.array(encoder.tags)

    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            score_offsets = (
                _list_offsets(batch)[:-1] + np.arange(len(batch)) * len(tag_names)
            ) * len(tag_names)
            chunk_bounds = np.flatnonzero(
                np.diff(score_offsets // _SCORE_BATCH_SIZE, prepend=-1, append=-1)
            )
            for chunk in (
                batch[start:end] for start, end in itertools.pairwise(chunk_bounds)
            ):
                tags, scores = broadcast_tagger.value.best_tags(
                    chunk.flatten().to_numpy(), _list_offsets(chunk)
                )
                tag_lists = pa.ListArray.from_arrays(
                    _list_offsets(chunk), tag_names.take(tags)
                )
                yield pa.StructArray.from_arrays(
                    [tag_lists, scores], ["tags", "line_score"]
                )

    prediction = arrow_udf(decode, "struct<tags: array<string>, line_score: double>")(
        "codes"
    )
    tagged = encoded.withColumn("best", prediction).select(*encoded.columns, "best.*")
    words = tagged.select("*", posexplode("tokens").alias("token_num", "token"))
    return words.selectExpr(
        *keys,
        "token_num",
        "token",
        "tags[token_num] AS pos_tag",
        "codes[token_num] >= 0 AS in_lexicon",
        "line_score",
    )
