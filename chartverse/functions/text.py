"""Column expressions for cleaning, normalizing and tokenizing lyrics."""

import re
import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    btrim,
    lit,
    lower,
    octet_length,
    regexp_replace,
    replace,
    split,
    trim,
    when,
)

# Marker tokens for the end of a line, a section and a song.
LINE_END, SECTION_END, SONG_END = MARKERS = ("<l>", "<s>", "<e>")

# Sentinel values for a failed lyrics search, an out-of-vocabulary word, and a word without a synonym.
NOT_FOUND = "song not found"
PLACEHOLDER = "replace"
NO_MATCH = "no match"

# All Unicode whitespace, including non-breaking spaces. U+3000 is the highest whitespace code point.
WHITESPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))


def _build_char_class(characters: str) -> str:
    return "[" + "".join(f"\\x{{{ord(character):x}}}" for character in characters) + "]"


def strip_text(text: Column) -> Column:
    """Strip all leading and trailing whitespace; Spark's `trim` removes only spaces."""
    return btrim(text.cast("string"), lit(WHITESPACE))


def normalize_name(name: Column) -> Column:
    """Lowercase and strip a title or artist name for matching across sites."""
    return strip_text(lower(name))


def simplify_name(name: Column) -> Column:
    """Lowercase a title or artist name and remove parenthesized text and non-alphanumeric characters."""
    without_parentheticals = regexp_replace(
        lower(name), r"(?=\()(?:[^)]*+\)|([^)]*+))", "$1"
    )
    return regexp_replace(without_parentheticals, r"[^\p{L}\p{Nd}]", "")


def split_literal(text: Column, separator: str) -> Column:
    """Split `text` on the literal `separator`, keeping empty strings."""
    return split(text, re.escape(separator))


def count_splits(text: Column, separator: str = " ") -> Column:
    """Count the elements `split_literal` would return, without building the array."""
    separator_bytes = octet_length(text) - octet_length(replace(text, lit(separator)))
    return (separator_bytes / len(separator.encode())).cast("int") + 1


def split_tokens(prepped_text: Column) -> Column:
    """Split preprocessed text into words and markers. Empty text returns an empty array."""
    return when(prepped_text == "", array().cast("array<string>")).otherwise(
        split_literal(prepped_text, " ")
    )


def is_word(token: Column) -> Column:
    """Check that `token` is neither empty nor a marker."""
    return ~token.isin("", *MARKERS)


def clean_lyrics(raw: Column) -> Column:
    """Remove section tags such as `[Chorus]`, the share counter (`12Embed`) and the header line.

    The tag and counter patterns avoid rescanning a failed match, so they run in linear time even on
    bad scrapes with many unclosed brackets or digits.
    """
    text = regexp_replace(raw, r"(?=\[)(?:[^\]]*+\]|([^\]]*+))", "$1")
    text = regexp_replace(text, r"[0-9](?<![0-9]{2})[0-9]*+Embed", "")
    return regexp_replace(text, r"\A[^\n]*+\n?", "")


def prep_text(text: Column, punctuation: str = string.punctuation) -> Column:
    """Remove punctuation, lowercase, replace line and section breaks with markers, and collapse whitespace.

    The lyrics site ends each song with `Embed`, so that word is replaced with the end-of-song marker.
    """
    if punctuation:
        text = regexp_replace(text, _build_char_class(punctuation), "")
    text = lower(text)
    for delimiter, marker in (
        ("\n\n", f" {SECTION_END} "),
        ("\n", f" {LINE_END} "),
        ("embed", f" {SONG_END}"),
    ):
        text = replace(text, lit(delimiter), lit(marker))
    # Java checks the non-ASCII members of a character class one by one, so exclude printable ASCII first.
    text = regexp_replace(text, f"[^ -~](?<={_build_char_class(WHITESPACE)})", " ")
    return trim(regexp_replace(text, "  +", " "))
