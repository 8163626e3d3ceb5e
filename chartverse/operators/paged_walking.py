"""Sample tokens within a `generation` task from an n-gram model that is too large to broadcast.

Each step is vectorized across prompts. A step's uncached contexts are fetched in one batch from the model's
`ContextFiles` and are reused in later steps until the cache is full.
"""

import numpy as np

from chartverse.operators.steering import NO_CONTEXT
from chartverse.sources.context_files import ContextFiles, encode_context_keys

_CACHED_ENTRIES = 2_000_000
# Fixed memory overhead per cached CDF, measured in entries.
_CDF_OVERHEAD = 8
_CDF_SCALE = 2.0**60
_SENTINEL_ID = 2**32 - 2


def _segmented_searchsorted(
    values: np.ndarray, starts: np.ndarray, ends: np.ndarray, bounds: np.ndarray
) -> np.ndarray:
    """For each sorted segment of `values`, return the index of the first value above its bound, or its last index."""
    positions, last_idx = starts, ends - 1
    for bit in reversed(range(int((ends - starts).max()).bit_length())):
        candidates = positions + (1 << bit)
        positions = np.where(
            (candidates <= last_idx)
            & (values.take(candidates - 1, mode="clip") <= bounds),
            candidates,
            positions,
        )
    return positions


class _ContextCdfs:
    """Cache of per-context CDFs over observed next tokens, each weighted by its mass times its steering weight."""

    def __init__(self, index: ContextFiles, steering_weights: np.ndarray):
        self._index = index
        self._leaning = steering_weights
        self._capacity = max(_CACHED_ENTRIES, 4 * len(steering_weights))
        self._tokens = np.zeros(1, np.int32)
        self._masses = np.zeros(1)
        self._upto = np.zeros(1, np.int64)
        self._clear()

    def _clear(self) -> None:
        self._numbers, self._edges, self._totals, self._escapes = (
            {},
            np.zeros(1, np.int64),
            np.zeros(0),
            np.zeros(0),
        )

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Return each context's CDF index, fetching cache misses. Indices are only valid until the next call."""
        if self._edges[-1] + _CDF_OVERHEAD * len(self._numbers) > self._capacity:
            self._clear()
        requested = keys.ravel().tolist()
        if missing := sorted(set(requested).difference(self._numbers)):
            self._numbers.update(
                zip(
                    missing,
                    range(len(self._numbers), len(self._numbers) + len(missing)),
                )
            )
            self._add(*self._index.entries(np.array(missing, keys.dtype)))
        return np.fromiter(
            map(self._numbers.get, requested), np.int64, len(requested)
        ).reshape(keys.shape)

    def _add(
        self, entries: np.ndarray, context_idx: np.ndarray, backoffs: np.ndarray
    ) -> None:
        tokens = entries["token_id"]
        masses = entries["mass"] * self._leaning.take(tokens)
        if not (has_mass := masses > 0).all():
            tokens = tokens[has_mass]
            masses = masses[has_mass]
            context_idx = context_idx[has_mass]
        offsets = context_idx.searchsorted(np.arange(len(backoffs) + 1))
        totals = np.zeros(len(backoffs))
        sizes = np.diff(offsets)
        starts = offsets[:-1][sizes > 0]
        totals[sizes > 0] = np.add.reduceat(masses, starts)
        # Integer sums are exact, so a CDF does not depend on which other contexts are fetched with it.
        increments = (masses / totals.repeat(sizes) * _CDF_SCALE).astype(np.int64)
        increments[starts[1:]] -= np.add.reduceat(increments, starts)[:-1]

        dest = slice(self._edges[-1], self._edges[-1] + len(tokens))
        if dest.stop > len(self._tokens):
            padding = dest.stop * 5 // 4 - len(self._tokens)
            buffers = (self._tokens, self._masses, self._upto)
            self._tokens, self._masses, self._upto = (
                np.pad(buffer, (0, padding)) for buffer in buffers
            )
        self._tokens[dest], self._masses[dest], self._upto[dest] = (
            tokens,
            masses,
            increments.cumsum(),
        )
        self._edges = np.append(self._edges, dest.start + offsets[1:])
        self._totals, self._escapes = np.append(self._totals, totals), np.append(
            self._escapes, backoffs
        )

    def draw(
        self, lines: np.ndarray, uniforms: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Sample one token per prompt and return the tokens with their probabilities.

        `lines` holds the CDF indices from `find`, with one row per context length, shortest first.
        """
        totals = self._totals[lines]
        backoffs = self._escapes[lines]
        normalizer = 0.0
        for total, backoff in zip(totals, backoffs):
            normalizer = total + backoff * normalizer
        # Back off to the next shorter context when a draw exceeds the mass of a context's observed tokens.
        draws = uniforms * normalizer
        cdf_idx = lines[-1]
        backs_off = True
        for length in range(len(lines) - 1, 0, -1):
            backs_off = backs_off & (draws >= totals[length])
            draws = np.where(
                backs_off, (draws - totals[length]) / backoffs[length], draws
            )
            cdf_idx = np.where(backs_off, lines[length - 1], cdf_idx)
        scaled_draws = (draws / self._totals[cdf_idx] * _CDF_SCALE).astype(np.int64)
        tokens = self._tokens[
            _segmented_searchsorted(
                self._upto, self._edges[cdf_idx], self._edges[cdf_idx + 1], scaled_draws
            )
        ]

        starts = self._edges[lines]
        ends = self._edges[lines + 1]
        mass = 0.0
        positions = np.where(
            starts < ends,
            _segmented_searchsorted(self._tokens, starts, ends, tokens - 1),
            0,
        )
        for token_mass, backoff in zip(
            self._masses[positions]
            * ((starts < ends) & (self._tokens[positions] == tokens)),
            backoffs,
        ):
            mass = token_mass + backoff * mass
        return tokens, mass / normalizer


def sample_tokens_paged(
    index: ContextFiles,
    steering_weights: np.ndarray,
    start_ids: np.ndarray,
    uniforms: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Sample tokens from a `NextTokenModel.context_index`, with the same result as `walking.sample_tokens`."""
    cdfs = _ContextCdfs(index, steering_weights)
    context_length = index.context_length
    ids = np.empty(uniforms.shape, np.int64)
    log_prob = np.zeros(len(start_ids))
    # A context has at most one entry per token, which bounds what one step can fetch.
    batch_size = max(1, _CACHED_ENTRIES // len(steering_weights))
    context_mask = np.tri(context_length + 1, context_length, -1, bool)[:, None]
    for rows in (
        slice(offset, offset + batch_size)
        for offset in range(0, len(start_ids), batch_size)
    ):
        recent_ids = np.full((len(start_ids[rows]), context_length), _SENTINEL_ID)
        np.copyto(
            recent_ids[:, 0], start_ids[rows], where=start_ids[rows] != NO_CONTEXT
        )
        for step, uniform in enumerate(uniforms[rows].T):
            tokens, probs = cdfs.draw(
                cdfs.find(encode_context_keys(np.where(context_mask, recent_ids, -1))),
                uniform,
            )
            ids[rows, step], recent_ids = tokens, np.column_stack(
                [tokens, recent_ids[:, :-1]]
            )
            log_prob[rows] += np.log(probs)
    return ids, log_prob
