"""Task-local autoregressive sampling from a broadcast n-gram model, used by `generation`."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from chartverse.operators.steering import NO_CONTEXT


@dataclass(frozen=True)
class NgramLevel:
    """The n-gram model's entries for a single context length.

    For vocabulary size V, `codes` holds context * V + token in ascending order, followed by a zero-mass
    sentinel for unseen n-grams. An entry's index is the context id of its (context, token) pair
    at the next level. `escape` holds the backoff weights, indexed by context id.
    """

    n_tokens: int
    codes: np.ndarray
    mass: np.ndarray
    escape: np.ndarray

    def find(self, contexts: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        """Return the entry index of each (context, token) pair, or the sentinel index if it is unseen."""
        query_codes = contexts * self.n_tokens + tokens
        indices = self.codes.searchsorted(query_codes)
        return np.where(
            self.codes[indices] == query_codes, indices, len(self.codes) - 1
        )


def context_levels(entries: pa.Table, n_tokens: int) -> list[NgramLevel]:
    """Group the collected `NextTokenModel.entries` into one level per context length, starting at 0."""
    lengths = pc.list_value_length(entries["context"]).to_numpy()
    levels = []
    for length in range(lengths.max(initial=0) + 1):
        rows = entries.filter(lengths == length)
        contexts = np.zeros(len(rows), np.int64)
        for level, ids in zip(
            levels,
            pc.list_flatten(rows["context"]).to_numpy().reshape(len(rows), length).T,
        ):
            contexts = level.find(contexts, ids)
        escape = np.ones(len(levels[-1].codes) if levels else 1)
        escape[contexts] = rows["escape"].to_numpy()
        codes = np.append(
            contexts * n_tokens + rows["token_id"].to_numpy(), np.iinfo(np.int64).max
        )
        order = codes.argsort()
        levels.append(
            NgramLevel(
                n_tokens,
                codes[order],
                np.append(rows["mass"].to_numpy(), 0.0)[order],
                escape,
            )
        )
    return levels


class _LevelCdf:
    """Unnormalized CDF over a level's entries, each weighted by its mass times its token's steering weight."""

    def __init__(self, level: NgramLevel, steer_weights: np.ndarray):
        contexts, tokens = np.divmod(level.codes, level.n_tokens)
        weights = level.mass * steer_weights[tokens]
        contexts = contexts[weights > 0]
        self._tokens = np.append(tokens[weights > 0], 0)
        weights = weights[weights > 0]
        offsets = contexts.searchsorted(np.arange(len(level.escape) + 1))
        self._upto = np.cumsum(weights)
        self._before = np.append(0.0, self._upto)[offsets[:-1]]
        self._last = offsets[1:] - 1
        self.totals = np.bincount(contexts, weights, len(level.escape))

    def token_at(self, contexts: np.ndarray, draws: np.ndarray) -> np.ndarray:
        """Look up each draw's token by inverse CDF. Draws are relative to the start of their context's interval."""
        indices = self._upto.searchsorted(self._before[contexts] + draws, "right")
        return self._tokens[np.minimum(indices, self._last[contexts])]


def sample_tokens(
    levels: list[NgramLevel],
    steer_weights: np.ndarray,
    start_ids: np.ndarray,
    uniforms: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each prompt's sampled ids and log-probability, given its start id and one steering weight per token."""
    cdfs = [_LevelCdf(level, steer_weights) for level in levels]
    zeros = np.zeros(len(start_ids), np.int64)
    start_contexts = np.where(
        start_ids == NO_CONTEXT, len(steer_weights), start_ids + zeros
    )
    contexts = [
        zeros,
        start_contexts,
        *(zeros + len(level.codes) - 1 for level in levels[1:]),
    ]
    sampled_ids = np.empty(uniforms.shape, np.int64)
    log_prob = np.zeros(len(start_ids))
    for step, uniform in enumerate(uniforms.T):
        states = [
            (cdf, ctx, cdf.totals[ctx], level.escape[ctx])
            for cdf, level, ctx in zip(cdfs, levels, contexts)
        ]
        normalizer = 0.0
        for _, _, total, escape in states:
            normalizer = total + escape * normalizer

        # Back off to the next shorter context when a draw falls outside the mass of the observed tokens.
        draw, token = uniform * normalizer, zeros - 1
        for cdf, ctx, total, escape in reversed(states[1:]):
            token = np.where(
                (token < 0) & (draw < total), cdf.token_at(ctx, draw), token
            )
            draw = (draw - total) / escape
        sampled_ids[:, step] = token = np.where(
            token < 0, cdfs[0].token_at(zeros, draw), token
        )

        mass = 0.0
        indices = [level.find(ctx, token) for level, ctx in zip(levels, contexts)]
        for level, index, (*_, escape) in zip(levels, indices, states):
            mass = level.mass[index] + escape * mass
        log_prob += np.log(mass * steer_weights[token] / normalizer)
        contexts = [zeros, *indices]
    return sampled_ids, log_prob
