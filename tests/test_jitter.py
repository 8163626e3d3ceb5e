"""Tests for splitting a batch into bounded slices of whole texts for jittering."""

import pyarrow as pa

from chartverse.operators import jitter


def test_batch_is_split_into_bounded_slices_of_whole_texts(monkeypatch):
    monkeypatch.setattr(jitter, "_TOKENS_PER_SLICE", 10)
    texts = [["la"] * length for length in (5, 5, 0, 30, 4, 6, 1)]
    slices = list(jitter._iter_bounded_slices([(pa.array(texts), pa.array(range(7)))]))
    assert [keys.to_pylist() for _, keys in slices] == [[0, 1], [2, 3], [4, 5], [6]]
    assert [
        text for slice_texts, _ in slices for text in slice_texts.to_pylist()
    ] == texts
