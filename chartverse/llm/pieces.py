r"""Pre-tokenization for byte-level BPE: split texts into words, numbers, symbols and whitespace.

BPE merges never cross pre-token boundaries. The split is vectorized over a batch of texts using character
classes, and is equivalent to matching this pattern:

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+
"""

import re
from collections.abc import Collection, Sequence

import numpy as np
import pyarrow as pa
from tokenizers import Regex, normalizers

from chartverse.llm.characters import lengths_to_offsets

_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
_SYMBOL, _LETTER, _NUMBER, _SPACE = range(4)


def pretokenize(texts: Sequence[str], special_tokens: Collection[str]) -> pa.ListArray:
    """Split each text into UTF-8 encoded pre-tokens. Special tokens are never split or merged with adjacent text."""
    special_pattern = (
        "|".join(map(re.escape, sorted(special_tokens, key=len, reverse=True)))
        or "(?!)"
    )
    special_regex = re.compile(f"({special_pattern})")
    segments = [
        (len(part), idx % 2)
        for text in texts
        for idx, part in enumerate(special_regex.split(text))
    ]
    lengths, is_special = np.transpose(segments)

    # Append padding as a separate segment so that lookaheads stay in bounds.
    joined = "".join([*texts, "\0\0\0"])
    is_segment_start = np.zeros(len(joined), bool)
    is_segment_start[lengths_to_offsets(lengths)] = True
    is_pretoken_start = _find_pretoken_starts(
        np.frombuffer(joined.encode("utf-32-le"), "<u4"), is_segment_start
    )
    is_pretoken_start[:-3] &= np.repeat(is_special == 0, lengths)
    starts = np.flatnonzero(is_pretoken_start | is_segment_start)

    encoded = joined.encode()
    byte_starts = (
        np.flatnonzero(np.frombuffer(encoded, np.uint8) & 0xC0 != 0x80)
        .take(starts)
        .astype(np.int32)
    )
    pretokens = pa.Array.from_buffers(
        pa.binary(), len(starts) - 1, [None, *map(pa.py_buffer, (byte_starts, encoded))]
    )
    return pa.ListArray.from_arrays(
        np.searchsorted(starts, lengths_to_offsets([*map(len, texts)])).astype(
            np.int32
        ),
        pretokens,
    )


def _classify_code_points(code_points: np.ndarray) -> np.ndarray:
    """Return each code point's character class. Unicode tables vary by version, so use those of `tokenizers`."""
    counts = np.bincount(code_points)
    alphabet = "".join(map(chr, np.flatnonzero(counts)))
    lookup = np.full(len(counts), _SYMBOL, np.uint8)
    for char_class, negated_pattern in (
        (_LETTER, r"\P{L}"),
        (_NUMBER, r"\P{N}"),
        (_SPACE, r"\S"),
    ):
        lookup[
            [
                *map(
                    ord,
                    normalizers.Replace(Regex(negated_pattern), "").normalize_str(
                        alphabet
                    ),
                )
            ]
        ] = char_class
    return lookup.take(code_points)


def _find_pretoken_starts(
    code_points: np.ndarray, is_segment_start: np.ndarray
) -> np.ndarray:
    classes = _classify_code_points(code_points)
    continues_segment = ~is_segment_start
    is_start = is_segment_start.copy()
    is_start[1:] |= classes[1:] != classes[:-1]

    # Split off the last whitespace character before non-whitespace. If it is a space, attach it to the next pre-token.
    is_last_space = (
        (classes[:-1] == _SPACE) & (classes[1:] != _SPACE) & continues_segment[1:]
    )
    is_start[:-1] |= is_last_space
    is_start[1:] &= ~(is_last_space & (code_points[:-1] == ord(" ")))

    apostrophes = np.flatnonzero(is_start & (code_points == ord("'")))
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(suffix, 1):
            matches = matches[
                (code_points[matches + offset] == ord(letter))
                & continues_segment[matches + offset]
            ]
        is_start[matches + 1], is_start[matches + 1 + len(suffix)] = False, True
    return is_start
