"""Report tests using small inputs and hand-calculated expected rows."""

from datetime import date, datetime
from math import cos, log, sin

import pytest

from chartverse.jobs import discover_jobs
from tests.support import assert_same_rows, token_rows, write_tables

JAN_3, JAN_10, JAN_24, JAN_31 = (date(1970, 1, day) for day in (3, 10, 24, 31))
DATE_IN_1981 = date(1981, 1, 3)


def entry(
    chart_date: date,
    song: str | None,
    artist: str = "Ann",
    rank: int = 1,
    chart_id: int = 1,
) -> tuple:
    return chart_id, chart_date, rank, song, artist, datetime(2022, 1, 1)


@pytest.fixture
def run(spark, tmp_path):
    def run_report(name: str, options: dict | None = None, **tables):
        return discover_jobs()[name](
            spark, write_tables(tmp_path, **tables), **options or {}
        )

    return run_report


def test_chart_week_audit(run):
    entries = [
        entry(JAN_3, "A"),
        entry(JAN_3, "a", "ANN"),
        entry(JAN_3, "B", rank=2),
        entry(JAN_3, None, rank=2),
    ]
    entries += [entry(JAN_3, "C", "NEW", rank=5), entry(JAN_10, "A")]
    expected = [(1, JAN_3, 5, 5, 2, 2, 1, 1, 1), (1, JAN_10, 1, 1, 0, 0, 0, 0, 0)]
    assert_same_rows(run("chart_week_audit", chart_entries=entries), expected)


def test_number_one_reigns_span_missing_weeks_and_allow_repeat_songs(run):
    entries = [
        entry(JAN_3, "A"),
        entry(JAN_3, "A"),
        entry(JAN_10, "X", rank=2),
        entry(JAN_24, "A", "Bo"),
    ]
    entries += [
        entry(JAN_31, "B"),
        entry(DATE_IN_1981, "A"),
        entry(JAN_10, "B", chart_id=2),
    ]
    expected = [
        (1, 1, "a", "ann", JAN_3, JAN_24, 2),
        (1, 2, "b", "ann", JAN_31, JAN_31, 1),
        (1, 3, "a", "ann", DATE_IN_1981, DATE_IN_1981, 1),
        (2, 1, "b", "ann", JAN_10, JAN_10, 1),
    ]
    assert_same_rows(run("number_one_reigns", chart_entries=entries), expected)
    assert_same_rows(
        run("number_one_changes"),
        [(row[0], row[4], row[2], "Ann", "ann") for row in expected],
    )


def test_lyrics_completeness(run):
    lyrics_by_song = {
        "b": None,
        "c": "song not found",
        "d": " " * 999,
        "e": " " * 998,
        "f": "",
        "z": "la",
    }
    result_df = run(
        "lyrics_completeness",
        chart_entries=[
            *(entry(JAN_3, song) for song in "abcdef"),
            entry(DATE_IN_1981, "g"),
        ],
        stored_lyrics=[(f"{song}-ann", text) for song, text in lyrics_by_song.items()],
    )
    counts_1970s = {
        "pending": 1,
        "no_text": 1,
        "not_found": 1,
        "too_long": 1,
        "usable": 2,
    }
    assert_same_rows(
        result_df,
        [
            *((1970, *count) for count in counts_1970s.items()),
            (1980, "pending", 1),
            (None, "orphan", 1),
        ],
    )


def test_song_structure_rollup(run):
    result_df = run(
        "song_structure_rollup",
        chart_entries=[
            entry(JAN_3, "A"),
            entry(JAN_3, "B", "Bo"),
            entry(DATE_IN_1981, "C"),
        ],
        artist_tags=[("ann", "f", 1970, False)],
        stored_lyrics=[
            ("a-ann", "La la\ndi\n\nda Embed"),
            ("b-bo", "la, do!"),
            ("c-ann", "re\n"),
        ],
    )
    expected = [
        ("decade_gender", 1970, "f", 1, 2, 3, 4, 3),
        ("decade_gender", 1970, None, 1, 1, 1, 2, 2),
        ("decade_gender", 1980, "f", 1, 1, 2, 1, 1),
        ("decade", 1970, None, 2, 3, 4, 6, 4),
        ("decade", 1980, None, 1, 1, 2, 1, 1),
        ("all", None, None, 3, 4, 6, 7, 5),
    ]
    assert_same_rows(result_df, expected)


def test_pruning_removes_only_oversized_songs_sections_and_lines(run):
    songs = {
        "19 sections": "\n\n".join("a" * 19),
        "20 sections": "\n\n".join("a" * 20),
        "lines": "\n".join("a" * 50) + "\n\n" + "\n".join("b" * 49),
        "words": " ".join("a" * 100) + "\n" + " ".join("b" * 99),
    }
    expected = [
        *(("19 sections", n, 0, "a") for n in range(19)),
        *(("lines", 1, n, "b") for n in range(49)),
    ]
    result_df = run("pruned_lyric_lines", stored_lyrics=songs.items())
    assert_same_rows(result_df, [*expected, ("words", 0, 1, " ".join("b" * 99))])


def test_first_seen_vocabulary(run):
    rows = token_rows({"a": ["d", "c"], "Z": [None, "b", "a", "a", "c"]})[::-1]
    expected = [("b", 0, "Z", 1), ("a", 1, "Z", 2), ("c", 2, "Z", 4), ("d", 3, "a", 0)]
    assert_same_rows(run("first_seen_vocabulary", song_tokens=rows), expected)


def test_word_replacement_is_limited_to_100_nearest_neighbors(run):
    # On the unit circle, 99 words absent from the lyrics lie between "near" and the only in-vocabulary word.
    # For "far", "near" is one extra neighbor, which pushes that word out of the top 100.
    angles = {"far": -0.9, "near": 0.0, "kept": 0.5} | {
        f"unsung{n}": 0.1 + n / 1000 for n in range(99)
    }
    tables = {
        "word_vectors": [
            ("zero", [0.0, 0.0]),
            *((word, [cos(angle), sin(angle)]) for word, angle in angles.items()),
        ],
        "stored_lyrics": [
            ("a-ann", "kept kept near\nfar"),
            ("b-ann", "kept zero unknown"),
        ],
        "chart_entries": [entry(JAN_3, "A"), entry(DATE_IN_1981, "B")],
    }
    expected = [
        ("kept", "kept", "kept", None),
        ("<l>", "<l>", "kept", None),
        ("near", "kept", "similar", 100),
    ]
    unmatched = [
        (word, "no match", "no_match", None) for word in ("far", "zero", "unknown")
    ]
    assert_same_rows(
        run("similar_word_replacements", {"size": 4}, **tables), expected + unmatched
    )
    expected_coverage = [(1970, 4, 2, 1, 1, 3 / 4), (1980, 3, 1, 0, 2, 1 / 3)]
    assert_same_rows(
        run("vocabulary_coverage_by_decade", {"size": 4}), expected_coverage
    )


def test_held_out_decade_loss(run):
    # Unigram probabilities of a, b and c: 2/6 each with the 1970s held out; 3/6, 2/6 and 1/6 with the 1980s held out.
    tokens = token_rows({"old": "aba"}, 1970) + token_rows({"new": "abc"}, 1980)
    seen_bigram_loss = -log(0.9 + 0.1 / 3)
    expected = [
        (1970, 2, 1, (seen_bigram_loss - log(0.1 / 3)) / 2, log(3)),
        (1980, 2, 1, (seen_bigram_loss - log(0.1 / 6)) / 2, (log(3) + log(6)) / 2),
    ]
    assert_same_rows(run("held_out_decade_loss", song_tokens=tokens), expected)


def test_batch_loss_includes_bigrams_across_song_boundaries(run):
    # All 6,400 bigrams are (a, a) except the last, which is in the second batch.
    aa_loss = -log(0.9 + 0.1 * 6401 / 6403)
    ab_loss = -log(0.1 * 2 / 6403)
    second_batch_loss = (3199 * aa_loss + ab_loss) / 3200
    expected = [
        (0, aa_loss, (aa_loss + second_batch_loss) / 2),
        (1, second_batch_loss, (aa_loss + second_batch_loss) / 2),
    ]
    assert_same_rows(
        run("batch_losses", song_tokens=token_rows({"long": "a" * 6400, "short": "b"})),
        expected,
    )


def test_steered_next_tokens(run):
    # Unigram probabilities are 2/5 and 3/5. After "a", next-token probabilities are 0.04 and 0.96,
    # which topic weights of 9 and 1 rescale to a ratio of 0.12 to 0.96.
    result_df = run(
        "steered_next_tokens",
        song_tokens=token_rows({"song": "abb"}),
        topic_terms=[(0, "a", 9.0), (0, "b", 1.0), (1, "unsung", 1.0)],
        topic_labels=[("mostly a", 0), ("useless", 1)],
        prompts=[(1, "a", "mostly a"), (2, "a", "useless"), (3, "A", None)],
    )
    expected = [
        (1, 1, True, "b", 8 / 9),
        (1, 2, True, "a", 1 / 9),
        (2, 1, False, "b", 0.96),
        (2, 2, False, "a", 0.04),
    ]
    assert_same_rows(
        result_df, [*expected, (3, 1, False, "b", 0.6), (3, 2, False, "a", 0.4)]
    )


def test_topic_inference_and_trends_use_stored_topics(run):
    # "both" is twice as likely in topic 7 as in topic 2, so ten iterations give odds of 1,024 to 1.
    terms = [(7, "rain", 1.0), (7, "both", 1.0), (2, "road", 30.0), (2, "both", 10.0)]
    songs = token_rows(
        {
            "mixed": ["rain", "road", "road", "road", "other"],
            "vague": ["both"],
            "alien": ["other"],
        }
    )
    result_df = run(
        "song_topic_inference",
        song_tokens=songs,
        topic_terms=terms,
        topic_labels=[("wet", 7), ("gone", 9)],
    )
    assert_same_rows(
        result_df,
        [
            ("mixed", 7, 0.25),
            ("mixed", 2, 0.75),
            ("vague", 7, 1024 / 1025),
            ("vague", 2, 1 / 1025),
        ],
    )
    assert_same_rows(
        run("topic_trends"), [(1990, "f", "wet", 2, (0.25 + 1024 / 1025) / 2)]
    )
