"""Derive counts, vocabularies, encoded songs and a batched token stream from the model tokens."""

from pyspark.sql import DataFrame, SparkSession

from chartverse.operators import lda, sequences, training, vocabulary
from chartverse.operators.sizing import Sized
from chartverse.sources.tables import read_table

__all__ = [
    "bag_of_words",
    "decoded_windows",
    "doc_term_matrix",
    "encoded_songs",
    "first_seen_vocabulary",
    "frequency_vocabulary",
    "lane_batches",
    "song_texts",
    "token_stream",
    "top_words_by_level",
]

LEVELS = {"decade": "song_decade", "gender": "gender", "artist": "artist_strip"}


def token_vocabulary(spark: SparkSession, data_dir: str) -> Sized:
    """Build the vocabulary shared by all models, with token ids assigned by descending frequency."""
    return vocabulary.frequency_vocab(read_table(spark, data_dir, "song_tokens"))


def encoded_blocks(
    spark: SparkSession, data_dir: str, vocab: Sized | None = None, **options
) -> tuple[Sized, DataFrame]:
    """Return `vocab` (built if omitted) and the songs as blocks of token ids. Passes `options` to `song_blocks`."""
    vocab = vocab or token_vocabulary(spark, data_dir)
    return vocab, sequences.song_blocks(
        read_table(spark, data_dir, "song_tokens"), vocab, **options
    )


def bag_of_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each token per song."""
    return vocabulary.bag_of_words(
        read_table(spark, data_dir, "song_tokens"), "song_id"
    )


def top_words_by_level(spark: SparkSession, data_dir: str, *, k: int = 10) -> DataFrame:
    """Return the `k` most frequent words for each decade, gender and artist."""
    return vocabulary.top_words(read_table(spark, data_dir, "song_tokens"), LEVELS, k)


def song_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct each song's text from its tokens."""
    return sequences.assemble_text(read_table(spark, data_dir, "song_tokens"))


def frequency_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign token ids in descending order of frequency."""
    return token_vocabulary(spark, data_dir).frame


def first_seen_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign token ids in order of first occurrence."""
    vocab_df = vocabulary.first_seen_vocab(
        read_table(spark, data_dir, "song_tokens")
    ).frame
    return vocab_df.select("token", "token_id", "first_song_id", "first_token_num")


def encoded_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each song as a sequence of token ids."""
    _, blocks = encoded_blocks(spark, data_dir)
    return sequences.assemble_songs(blocks)


def doc_term_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the sparse song-by-term count matrix used as input to topic models."""
    return lda.doc_term_matrix(
        bag_of_words(spark, data_dir), token_vocabulary(spark, data_dir)
    )


def token_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate all songs, ordered by id, into a single indexed sequence of encoded tokens."""
    _, blocks = encoded_blocks(spark, data_dir, keep_numbers=True)
    return training.token_stream(training.stream_by_id(blocks))


def lane_batches(
    spark: SparkSession,
    data_dir: str,
    *,
    lanes: int = training.BATCH_SIZE,
    length: int = training.WINDOW
) -> DataFrame:
    """Split the token stream into batches, keeping each lane (batch row) contiguous across consecutive batches."""
    _, blocks = encoded_blocks(spark, data_dir)
    return training.lane_batches(
        training.stream_by_id(blocks), lanes=lanes, length=length
    )


def decoded_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the windows from `lane_batches` back into text."""
    vocab, blocks = encoded_blocks(spark, data_dir)
    return training.decode_windows(
        training.lane_batches(training.stream_by_id(blocks)),
        ["batch_num", "lane"],
        vocab,
    )
