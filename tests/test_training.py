"""Tests for training data splits, shuffling and windowing against plain Python reference streams."""

from itertools import accumulate

import numpy as np
import pytest

from chartverse.plans import tokens
from tests.support import token_rows, write_tables

# Maps the number of corpus songs in a decade to the expected training set size.
TRAIN_SIZE_BY_STRATUM_SIZE = {
    1: 1,
    4: 4,
    5: 4,
    6: 5,
    10: 9,
    15: 14,
    25: 22,
    35: 32,
    1005: 904,
}


@pytest.fixture(scope="module")
def strata_dir(tmp_path_factory) -> str:
    rows = token_rows({"no lyrics": "a", "missed": "a"}, 0)
    lyrics = [("missed", "song not found")]
    for size in TRAIN_SIZE_BY_STRATUM_SIZE:
        songs = {
            f"{size}-{number:04}": "ab"[: 1 + number % 2] for number in range(size)
        }
        rows += token_rows(songs | {f"{size} outside": [None]}, decade=size)
        lyrics += [(song_id, "") for song_id in songs]
    return write_tables(
        tmp_path_factory.mktemp("strata"), song_tokens=rows, stored_lyrics=lyrics
    )


@pytest.mark.parametrize(
    "n_tokens, starts", [(6, []), (7, [0, 3]), (12, [0, 3]), (13, [0, 6, 3, 9])]
)
def test_batch_requires_one_extra_token_for_targets(spark, tmp_path, n_tokens, starts):
    data_dir = write_tables(
        tmp_path,
        song_tokens=token_rows(
            {letter: letter for letter in "abcdefghijklm"[:n_tokens]}
        ),
    )
    batches = (
        tokens.lane_batches(spark, data_dir, lanes=2, length=3)
        .orderBy("batch_num", "lane")
        .collect()
    )
    assert [row[2:] for row in batches] == [
        (n, [n, n + 1, n + 2], [n + 1, n + 2, n + 3]) for n in starts
    ]
