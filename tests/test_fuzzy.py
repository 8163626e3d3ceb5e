"""Tests for fuzzy name matching, checked against brute-force edit distances on synthetic names."""

import random
from itertools import product

import pytest

from chartverse.operators import fuzzy
from chartverse.operators.lyrics import fuzzy_lookup_lyrics
from chartverse.session import MAX_BROADCAST_BYTES
from chartverse.sources.tables import SCHEMAS, small_table
from tests.awkward_tables import hour
from tests.support import (
    assert_same_rows,
    executed_plans,
    settings,
)

NAMES = "artist int, name string"


def edit_distance(left: str, right: str) -> int:
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    prev_row[j] + (left_char != right_char),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


def misspelt(name: str, n_edits: int, letters: str, rng: random.Random) -> str:
    for _ in range(n_edits):
        position = rng.randrange(len(name) + 1)
        name = (
            name[:position]
            + rng.choice(["", *letters])
            + name[position + rng.randrange(2) :]
        )
    return name


@pytest.mark.parametrize(
    "letters, chars_per_edit", [("ab^$é𝔞", 5), ("ab", 3), ("abcdefghijklmnop", 4)]
)
def test_matches_exactly_the_pairs_within_edit_distance_threshold(
    spark, monkeypatch, letters, chars_per_edit
):
    monkeypatch.setattr(fuzzy, "_TILE_NAMES", 9)
    rng = random.Random(chars_per_edit)
    left = [(n % 3, "".join(rng.choices(letters, k=n % 22))) for n in range(150)] + [
        (0, None),
        (None, "a"),
    ]
    right = [
        (artist, misspelt(name, rng.randrange(7), letters, rng))
        for artist, name in left * 2
        if name
    ]
    pairs = (
        (a, x, y)
        for (a, x), (b, y) in product(set(left), set(right))
        if a == b and a is not None and x and y
    )
    distances = [(artist, x, y, edit_distance(x, y)) for artist, x, y in pairs]
    expected = [
        row for row in distances if chars_per_edit * row[3] <= max(map(len, row[1:3]))
    ]
    assert len({row[3] for row in expected}) > 4
    input_dfs = (small_table(spark, rows, NAMES) for rows in (left, right))
    assert_same_rows(
        fuzzy.fuzzy_match_names(*input_dfs, ["artist"], chars_per_edit), expected
    )


def test_common_prefix_does_not_inflate_candidate_pairs(spark):
    rng = random.Random(0)
    letters = "abcdefghijklmnopqrstuvwxyz"
    left = [(0, "the" + "".join(rng.choices(letters, k=16))) for _ in range(2000)]
    right = [(0, misspelt(name, 2, letters, rng)) for _, name in left]
    names = fuzzy.assign_name_ids(
        small_table(spark, left, NAMES), small_table(spark, right, NAMES)
    )
    assert (
        len(left)
        <= fuzzy.candidate_pairs(names.frame, [], 5).count()
        < len(left) * len(right) / 400
    )


def test_uses_shuffle_join_when_combined_size_exceeds_broadcast_limit(spark):
    rng = random.Random(1)
    names = ["".join(rng.choices("abcdefghijklmnop", k=12)) for _ in range(100)]
    songs = small_table(
        spark,
        [(name,) * 3 for name in names],
        "song_id string, title string, artist_strip string",
    )
    hits = [(n, name[1:], name, f"\n{name}", hour(0)) for n, name in enumerate(names)]
    broadcast_conf = {
        MAX_BROADCAST_BYTES: "50000",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with settings(spark, broadcast_conf), executed_plans(spark) as plans:
        matches = fuzzy_lookup_lyrics(
            songs, small_table(spark, hits, SCHEMAS["lyric_hits"])
        ).collect()
    assert_same_rows(matches, [(name, name, n, 1) for n, name in enumerate(names)])
    assert not any("BroadcastExchange" in plan for plan in plans)


def test_edit_distance_is_checked_in_the_candidate_join_condition(spark):
    left = [(0, "abcdefghij")]
    right = [(0, "abcdefghix"), (0, "abcdejihgf")]
    with executed_plans(spark) as plans:
        matches = fuzzy.fuzzy_match_names(
            small_table(spark, left, NAMES), small_table(spark, right, NAMES)
        ).collect()
    assert matches == [("abcdefghij", "abcdefghix", 1)]
    conditions = [
        line for plan in plans for line in plan.splitlines() if "bit_count" in line
    ]
    assert conditions and all("levenshtein" in line for line in conditions)


def test_ngrams_are_generated_only_for_groups_large_on_both_sides(spark, monkeypatch):
    rng = random.Random(2)
    captured_rows = []
    original_grams = fuzzy._grams
    monkeypatch.setattr(
        fuzzy,
        "_grams",
        lambda names, *args: captured_rows.extend(names.collect())
        or original_grams(names, *args),
    )
    left = [
        (max(n - 30, 0), "".join(rng.choices("abcdefghijklmnop", k=12)))
        for n in range(60)
    ]
    input_dfs = small_table(spark, left, NAMES), small_table(
        spark, [(artist, name[1:]) for artist, name in left], NAMES
    )
    assert_same_rows(
        fuzzy.fuzzy_match_names(*input_dfs, ["artist"]),
        [(artist, name, name[1:], 1) for artist, name in left],
    )
    assert {row.artist for row in captured_rows} == {0}
