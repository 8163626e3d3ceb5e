"""Build the corpus and its section, line and token tables from the stored lyrics."""

import string
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, lit

from chartverse.functions.seeded import DEFAULT_SEED, seeded_uniform
from chartverse.operators import content, tagging
from chartverse.operators.context_tagging import tag_by_context
from chartverse.operators.joins import skew_safe_join
from chartverse.operators.sizing import measure
from chartverse.operators.vocabulary import word_counts
from chartverse.plans.catalog import charted_songs, tagged_songs
from chartverse.scratch import new_folder
from chartverse.session import run_concurrently
from chartverse.sources.tables import read_table, write_table

__all__ = [
    "approx_distinct_words",
    "approx_length_quantiles",
    "clean_lyric_lines",
    "content_tables_build",
    "context_tagged_tokens",
    "context_tagger_accuracy",
    "lyric_lines",
    "lyric_sections",
    "lyric_tokens",
    "pos_tag_guesser",
    "pos_tagged_tokens",
    "prepared_lyrics",
    "pruned_lyric_lines",
    "song_corpus",
    "song_structure_rollup",
]

# Matches anything except lowercase ASCII letters, digits, spaces and marker brackets. The characters are
# listed explicitly because Java's regex engine is about ten times slower on a class with multiple ranges.
UNWANTED_CHARACTERS = f"[^{string.ascii_lowercase}{string.digits} <>]"

LENGTH_PERCENTS = (25, 50, 75, 90, 99)


def song_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the available lyrics with each song's decade, year, gender, artist and title."""
    songs = tagged_songs(spark, data_dir).select(*content.SONG_COLUMNS)
    return content.build_corpus(read_table(spark, data_dir, "stored_lyrics"), songs)


def prepared_lyrics(
    spark: SparkSession, data_dir: str, *, limit: int = content.MAX_SONG_PIECES
) -> DataFrame:
    """Normalise lyrics and add line, section and end markers, dropping lookup misses and oversized false matches."""
    return content.prepare_lyrics(
        read_table(spark, data_dir, "stored_lyrics"), limit
    ).drop("lyrics")


def lyric_sections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the prepared lyrics into numbered sections."""
    return content.sections(prepared_lyrics(spark, data_dir))


def lyric_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the prepared lyrics into lines, numbered within each section."""
    return content.lines(lyric_sections(spark, data_dir))


def lyric_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the prepared lyrics into tokens, numbered within each line. Includes songs not in the catalog."""
    return content.tokens(lyric_lines(spark, data_dir))


def pruned_lyric_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter lines by the limits on sections per song, lines per section and words per line."""
    return content.filter_lines_by_limits(prepared_lyrics(spark, data_dir))


def clean_lyric_lines(
    spark: SparkSession, data_dir: str, *, pattern: str = UNWANTED_CHARACTERS
) -> DataFrame:
    """Return the lines that contain no match for the regex `pattern`."""
    return content.exclude_matching_rows(
        lyric_lines(spark, data_dir), "line_lyrics", pattern
    )


def pos_tagged_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag the words in each line with their part of speech (POS) from the lexicon."""
    return tagging.tag_tokens(
        lyric_lines(spark, data_dir), read_table(spark, data_dir, "pos_lexicon")
    )


def context_tagged_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """POS-tag the words in each line, inferring tags from context for words missing from the lexicon."""
    return tag_by_context(
        lyric_lines(spark, data_dir), read_table(spark, data_dir, "pos_lexicon")
    )


def context_tagger_accuracy(
    spark: SparkSession,
    data_dir: str,
    *,
    held_out_share: float = 0.2,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Compute the accuracy of the context tagger and the default-tag baseline on words held out from the lexicon.

    Returns one row per `known_tag` among the held-out words in the lyrics, plus a grand total row with a null tag.
    """
    lexicon = read_table(spark, data_dir, "pos_lexicon")
    is_held_out = seeded_uniform(seed, "hidden", "token") < held_out_share
    held_out = measure(
        lexicon.filter(is_held_out).withColumnRenamed("pos_tag", "known_tag")
    )
    tagged = skew_safe_join(
        tag_by_context(lyric_lines(spark, data_dir), lexicon.filter(~is_held_out)),
        held_out,
        ["token"],
    )
    predictions = {
        "context_accuracy": col("pos_tag"),
        "default_accuracy": lit(tagging.DEFAULT_TAG),
    }
    scored = tagged.withColumns(
        {
            name: (tag == col("known_tag")).cast("int")
            for name, tag in predictions.items()
        }
    )
    return scored.rollup("known_tag").agg(
        count("*").alias("n_tokens"), *(avg(name).alias(name) for name in predictions)
    )


def pos_tag_guesser(
    spark: SparkSession, data_dir: str, *, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Predict each word's POS tag from its spelling, including words missing from the lexicon."""
    words = word_counts(prepared_lyrics(spark, data_dir)).select(
        col("word").alias("token")
    )
    return tagging.predict_tags(
        words, read_table(spark, data_dir, "pos_lexicon"), seed=seed
    )


def song_structure_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the songs, sections, lines and words in the corpus by decade and gender, with subtotals."""
    return content.compute_structure_totals(
        content.prepare_lyrics(song_corpus(spark, data_dir))
    )


def approx_distinct_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the vocabulary size per year without shuffling individual words."""
    corpus = content.build_corpus(
        read_table(spark, data_dir, "stored_lyrics"), charted_songs(spark, data_dir)
    )
    return content.estimate_vocabulary_sizes(
        content.prepare_lyrics(corpus), "song_year"
    )


def approx_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate lyric length quantiles per decade, to validate the length limit that filters out false matches."""
    lengths = content.compute_song_lengths(read_table(spark, data_dir, "stored_lyrics"))
    songs = charted_songs(spark, data_dir).join(lengths, "song_id")
    return content.compute_length_quantiles(songs, "song_decade", LENGTH_PERCENTS)


def write_content_tables(
    lyrics: DataFrame, catalog: DataFrame, out_dir: str, strict: bool = False
) -> DataFrame:
    """Write the five output tables of `content_tables_build` and return `tokens`."""
    corpus = content.build_corpus(lyrics, catalog.select(*content.SONG_COLUMNS), strict)
    corpus = write_table(corpus, f"{out_dir}/corpus")
    reduced = write_table(content.prepare_lyrics(corpus), f"{out_dir}/corpus_reduced")
    write_tasks = (
        partial(write_table, df, f"{out_dir}/{name}")
        for name, df in content.build_text_hierarchy(reduced).items()
    )
    return run_concurrently(lyrics.sparkSession, *write_tasks)[-1]


def content_tables_build(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    strict: bool = False,
) -> DataFrame:
    """Write the lyrics to the `corpus`, `corpus_reduced`, `sections`, `lines` and `tokens` tables.

    Existing tables are overwritten. If `strict` is set, duplicate song ids fail the job.
    """
    out_dir = out_dir or new_folder(spark, "content_tables_build")
    lyrics = read_table(spark, data_dir, "stored_lyrics")
    catalog = tagged_songs(spark, data_dir)
    return write_content_tables(lyrics, catalog, out_dir, strict)
