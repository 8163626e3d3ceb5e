"""Lyrics vocabulary jobs: word counts, similarity search, and mapping words to model tokens."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from chartverse.functions.seeded import DEFAULT_SEED
from chartverse.operators import search, synonyms, vocabulary
from chartverse.operators.content import SONG_COLUMNS, prepare_lyrics
from chartverse.operators.jitter import NOISE_VARIANCE, jitter_words
from chartverse.operators.ordering import first_per_group
from chartverse.operators.sizing import Sized
from chartverse.operators.synonyms import NEIGHBORS
from chartverse.operators.vocabulary import KEPT_WORDS
from chartverse.plans.catalog import charted_songs, tagged_songs
from chartverse.plans.content import prepared_lyrics
from chartverse.plans.lyrics import collected_lyrics
from chartverse.scratch import materialize, new_folder
from chartverse.sources.tables import read_table, write_table

__all__ = [
    "approx_nearest_words",
    "approx_top_vocabulary",
    "corpus_vocabulary",
    "jittered_words",
    "model_tokens_build",
    "nearest_words",
    "reduced_lyrics",
    "similar_word_replacements",
    "song_tokens_build",
    "vocabulary_coverage_by_decade",
    "word_neighbor_graph",
]


def word_index(spark: SparkSession, data_dir: str) -> Sized:
    """Build a similarity search index over the word vectors."""
    return search.build_search_index(read_table(spark, data_dir, "word_vectors"))


def _word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return vocabulary.word_counts(prepared_lyrics(spark, data_dir))


def corpus_vocabulary(
    spark: SparkSession, data_dir: str, *, size: int = KEPT_WORDS
) -> DataFrame:
    """Rank all words in the prepared lyrics by frequency and flag those in the model vocabulary."""
    return vocabulary.ranked_words(_word_counts(spark, data_dir), size)


def approx_top_vocabulary(
    spark: SparkSession, data_dir: str, *, k: int = KEPT_WORDS
) -> DataFrame:
    """Estimate the `k` most frequent words. Use this when the full vocabulary is too large to rank."""
    return vocabulary.frequent_words(prepared_lyrics(spark, data_dir), k)


def reduced_lyrics(
    spark: SparkSession, data_dir: str, *, size: int = KEPT_WORDS
) -> DataFrame:
    """Replace out-of-vocabulary words in the lyrics with a placeholder token."""
    lyrics_df = materialize(prepared_lyrics(spark, data_dir))
    vocab_words = [
        row.word
        for row in vocabulary.kept_words(
            vocabulary.word_counts(lyrics_df), size
        ).collect()
    ]
    return vocabulary.reduce_to_vocab(lyrics_df, vocab_words)


def nearest_words(
    spark: SparkSession, data_dir: str, *, k: int = NEIGHBORS
) -> DataFrame:
    """Find the exact `k` nearest neighbors of each model token."""
    words_df = (
        read_table(spark, data_dir, "song_tokens")
        .select(col("token").alias("word"))
        .distinct()
    )
    return search.nearest_words(words_df, word_index(spark, data_dir), k)


def word_neighbor_graph(
    spark: SparkSession, data_dir: str, *, k: int = 10
) -> DataFrame:
    """Build the exact k-nearest-neighbor graph of the word vectors, pruning to avoid an all-pairs comparison."""
    index = word_index(spark, data_dir)
    return search.pruned_neighbors(index.frame, index, k)


def approx_nearest_words(
    spark: SparkSession, data_dir: str, *, k: int = 10
) -> DataFrame:
    """Find approximate neighbors of each word in the lyrics, trading a little recall for far fewer comparisons."""
    return search.approximate_neighbors(
        _word_counts(spark, data_dir), word_index(spark, data_dir), k
    )


def similar_word_replacements(
    spark: SparkSession, data_dir: str, *, size: int = KEPT_WORDS
) -> DataFrame:
    """Map each out-of-vocabulary word to its nearest vocabulary word, if one is similar enough."""
    return synonyms.replace_with_similar(
        _word_counts(spark, data_dir), word_index(spark, data_dir), size
    )


def vocabulary_coverage_by_decade(
    spark: SparkSession, data_dir: str, *, size: int = KEPT_WORDS
) -> DataFrame:
    """Compute vocabulary coverage of each decade's lyrics and the gain from near-synonym replacement."""
    lyrics_df = prepared_lyrics(spark, data_dir)
    songs_df = charted_songs(spark, data_dir)
    return synonyms.coverage(lyrics_df, songs_df, word_index(spark, data_dir), size)


def model_tokens_build(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    size: int = KEPT_WORDS,
) -> DataFrame:
    """Write the lyrics as `model_tokens`, replacing out-of-vocabulary words with near synonyms or a placeholder."""
    tokens_df = synonyms.model_tokens(
        prepared_lyrics(spark, data_dir), word_index(spark, data_dir), size
    )
    return write_table(
        tokens_df, f"{out_dir or new_folder(spark, 'model_tokens_build')}/model_tokens"
    )


def song_tokens_build(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    collection_dir: str = "",
    size: int = KEPT_WORDS,
) -> DataFrame:
    """Write the model tokens of the catalog's songs as `song_tokens.parquet`, the input of all models.

    Catalog and lyrics come from the input tables, or from the output of `charts_to_tokens_run` in
    `collection_dir`. Models know a song by its id, so of songs that share one, the first to chart counts.
    """
    if collection_dir:
        catalog_df = spark.read.parquet(f"{collection_dir}/catalog")
        lyrics_df = collected_lyrics(spark, collection_dir).read().drop("added")
    else:
        catalog_df = tagged_songs(spark, data_dir)
        lyrics_df = read_table(spark, data_dir, "stored_lyrics")
    songs_df = first_per_group(catalog_df, ["song_id"], ["first_date", "title"]).select(
        *SONG_COLUMNS
    )
    # Left join so that lyrics outside the catalog still count toward the vocabulary, as in `model_tokens_build`.
    song_lyrics_df = prepare_lyrics(lyrics_df).join(songs_df, "song_id", "left")
    tokens_df = synonyms.model_tokens(
        song_lyrics_df, word_index(spark, data_dir), size
    ).dropna(subset="title")
    return write_table(
        tokens_df,
        f"{out_dir or new_folder(spark, 'song_tokens_build')}/song_tokens.parquet",
    )


def jittered_words(
    spark: SparkSession,
    data_dir: str,
    *,
    variance: float = NOISE_VARIANCE,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Replace each prompt's start token with a random near neighbor by adding noise to its vector."""
    prompts_df = read_table(spark, data_dir, "prompts").select(
        "prompt_id", "start_token"
    )
    return jitter_words(
        prompts_df,
        "prompt_id",
        "start_token",
        word_index(spark, data_dir),
        variance,
        seed,
    )
