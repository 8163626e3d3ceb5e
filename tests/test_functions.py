"""Tests for column expressions, using hand-written cases and a Python reference on generated text."""

import re
import string
from datetime import date, timedelta

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, struct

from chartverse.functions import songs, text
from chartverse.functions.seeded import seeded_uniform
from chartverse.sources.tables import small_table

FRAGMENTS = [
    "a",
    "É",
    "🎵",
    "12",
    "Embed",
    "em",
    "bed",
    "[",
    "]",
    "<s>",
    "’",
    "\n",
    "\n",
    " ",
    " ",
]
FRAGMENTS += text.WHITESPACE[::3]
texts = st.lists(
    st.lists(st.sampled_from(FRAGMENTS), max_size=20).map("".join),
    min_size=50,
    max_size=100,
)


def apply(spark, function, values, data_type="string") -> list:
    df = small_table(spark, [(value,) for value in values], f"value {data_type}")
    return [row[0] for row in df.select(function(col("value"))).collect()]


def check(spark, function, cases: dict, data_type="string") -> None:
    assert dict(zip(cases, apply(spark, function, cases, data_type))) == cases


def test_primary_artist_splits_on_separators_in_order(spark):
    cases = {
        "Ann Lee Featuring Bo": "ann lee",
        "Ann X Bo": "ann",
        "Ann Duet With Bo": "ann",
        "Ann & Bo And Cy": "ann & bo and cy",
        "Big Sam X Featuring Bo": "big sam",
        "Ann With X Bo": "ann with",
        "Featuring Bo": "",
        " ÉVA\t": "éva",
        "RE-\nENTRY": "re-entry",
        None: None,
    }
    check(spark, songs.primary_artist, cases)


def test_clean_lyrics(spark):
    cases = {
        "T Lyrics[Verse 1]\nOne two\n\n[Chorus]\nThree12Embed": "One two\n\n\nThree",
        "T Lyrics\nOneEmbed": "OneEmbed",
        "T [a\nb] Lyrics\n[open $1": "[open $1",
        "only a heading": "",
        None: None,
    }
    check(spark, text.clean_lyrics, cases)


def test_clean_lyrics_handles_large_malformed_input(spark):
    # Synthetic malformed text on which a backtracking regex would take hours.
    malformed_text = "7" * 1_000_000 + "[" * 1_000_000
    assert apply(spark, text.clean_lyrics, [f"heading\n{malformed_text}"]) == [
        malformed_text
    ]


def test_prep_text(spark):
    cases = {
        "Don't go,\nstay!\n\nHomeEmbed": "dont go <l> stay <s> home <e>",
        "a\n\n\nb": "a <s> <l> b",
        "a\n\n\n\nb": "a <s> <s> b",
        "a\r\n\r\nb": "a <l> <l> b",
        "Embedded heart": "<e>ded heart",
        "it’s ÉTÉ": "it’s été",
        string.punctuation: "",
        None: None,
    }
    check(spark, text.prep_text, cases)
    check(
        spark,
        lambda value: text.prep_text(value, punctuation="’]"),
        {"It’s [x]!": "its [x!"},
    )
    check(spark, lambda value: text.prep_text(value, punctuation=""), {"Hey!": "hey!"})


@settings(max_examples=5, deadline=None, database=None)
@given(texts)
def test_prep_text_preserves_letters_and_normalizes_whitespace(spark, values):
    for value, prepared in zip(values, apply(spark, text.prep_text, values)):
        assert prepared == " ".join(prepared.split())
        assert 2 * prepared.count("<s>") + prepared.count("<l>") == value.count("\n")
        letters = [
            letter
            for letter in value.lower()
            if not letter.isspace() and letter not in string.punctuation
        ]
        assert list(re.sub("<[sl]>| ", "", prepared).replace("<e>", "embed")) == letters


@settings(max_examples=3, deadline=None, database=None)
@given(texts)
def test_strip_split_and_count_match_python(spark, values):
    assert apply(spark, text.strip_text, values) == [value.strip() for value in values]
    for separator in (" ", "<s>", "[", "🎵"):
        actual = apply(
            spark,
            lambda v: struct(
                text.split_literal(v, separator), text.count_splits(v, separator)
            ),
            values,
        )
        assert actual == [
            (value.split(separator), value.count(separator) + 1) for value in values
        ]


def test_iso_date_accepts_only_valid_dates_in_strict_format(spark):
    invalid_dates = [
        "2021-02-29",
        "2020-2-29",
        " 2020-02-29",
        "2020-02-29\n",
        "2020-02-29T00",
        "0000-01-01",
        "",
        None,
    ]
    check(
        spark,
        songs.iso_date,
        {"2020-02-29": date(2020, 2, 29), **dict.fromkeys(invalid_dates)},
    )


def test_decade(spark):
    cases = {date(1969, 12, 31): 1960, date(1970, 1, 1): 1970}
    check(spark, lambda day: songs.year_and_decade(day)[1], cases, "date")


def test_chart_calendar_is_the_same_from_monday_to_sunday(spark):
    days = [
        date(2022, 4, 25),
        date(2022, 4, 27),
        date(2022, 4, 30),
        date(2022, 5, 1),
        date(2022, 5, 2),
    ]
    *same_week, next_week = (
        spark.range(1).select(*map(songs.chart_calendar, days)).first()
    )
    saturdays = [date(1958, 12, 27) + timedelta(weeks=n) for n in range(3305)]
    assert same_week == [saturdays] * 4
    assert next_week == [*saturdays, date(2022, 4, 30)]


def test_is_chart_date_matches_chart_calendar(spark):
    as_of = date(2022, 4, 27)
    first_saturday = date(2022, 4, 9)
    days = [date(2022, 3, 20) + timedelta(days=n) for n in range(50)]
    flags = apply(
        spark, lambda day: songs.is_chart_date(day, as_of, first_saturday), days, "date"
    )
    calendar = (
        spark.range(1).select(songs.chart_calendar(as_of, first_saturday)).first()[0]
    )
    assert (
        [day for day, flag in zip(days, flags) if flag]
        == calendar
        == [date(2022, 4, n) for n in (2, 9, 16, 23)]
    )


def test_seeded_values_are_uniform_and_uncorrelated_across_seeds_and_purposes(spark):
    random_cols = [
        seeded_uniform(1, "a", "id"),
        seeded_uniform(2, "a", "id"),
        seeded_uniform(1, "b", "id"),
    ]
    values = np.array(spark.range(20_000).select(*random_cols).collect()).T
    assert 0 <= values.min() and values.max() < 1
    assert np.abs(np.sort(values) - np.linspace(0, 1, 20_000)).max() < 0.015
    assert np.abs(np.corrcoef(values) - np.eye(3)).max() < 0.03
