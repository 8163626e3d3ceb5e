"""Score whole songs with a recurrent network.

The hidden state carries across an entire song, so all its blocks go to one task, which streams them in order and
holds one in memory at a time. Single-block songs, the vast majority, are batched with others of similar length.
"""

import itertools
import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, size

from chartverse.operators.lstm import Scorer
from chartverse.operators.recurrent import BATCH, Checkpoint, in_replicas
from chartverse.session import parallelism

_BATCH_SIZE = 256
_MAX_SCORES_PER_BATCH = 2**20
_TOKENS_PER_TASK = 5_000_000


def _mean_losses(scorer: Scorer, chunks: Iterable[list[np.ndarray]]) -> np.ndarray:
    """Return each sequence's mean -ln P, excluding its first token. Only the last of the `chunks` may be ragged."""
    state = None
    last_ids = None
    total_loss = 0.0
    n_targets = 0
    for sequences in chunks:
        ids = np.full((max(map(len, sequences)), len(sequences)), -1)
        for i, sequence in enumerate(sequences):
            ids[: len(sequence), i] = sequence
        ids = ids if last_ids is None else np.vstack([last_ids, ids])
        state = state or scorer.network.blank_state(len(sequences))
        for inputs, targets in itertools.pairwise(ids):
            total_loss += scorer.surprises(inputs, targets, state) * (targets >= 0)
        last_ids = ids[-1]
        n_targets = n_targets + (ids[1:] >= 0).sum(axis=0)
    return total_loss / n_targets


def song_losses(checkpoint: Checkpoint, blocks: DataFrame) -> DataFrame:
    """Return `n_targets` and the mean cross-entropy `loss` (null if no targets) for every song in `song_blocks`.

    Scoring runs at the floating-point precision of the stored checkpoint.
    """
    network = checkpoint.network
    scorable = blocks.filter("n_tokens > 1 AND size(token_ids) > 0")
    n_tokens = scorable.agg(F.sum(size("token_ids"))).first()[0] or 0
    n_tasks = max(
        parallelism(blocks.sparkSession), math.ceil(n_tokens / _TOKENS_PER_TASK)
    )
    inputs = scorable.select(
        lit(BATCH).alias("kind"),
        pmod(F.hash("song_id"), lit(n_tasks)).alias("replica"),
        col("n_tokens").alias("piece"),
        "song_id",
        "block_num",
        "token_ids",
    )

    def get_multi_block_song_id(row: dict) -> str | None:
        return row["song_id"] if len(row["token_ids"]) < row["piece"] else None

    def score(weights: np.ndarray, rows: Iterator[dict]) -> Iterator[pa.RecordBatch]:
        scorer = Scorer(network, weights[0])
        batch_size = min(
            _BATCH_SIZE, math.ceil(_MAX_SCORES_PER_BATCH / network.n_tokens)
        )
        for multi_block_song_id, group in itertools.groupby(
            rows, get_multi_block_song_id
        ):
            if multi_block_song_id is not None:
                losses = _mean_losses(scorer, ([row["token_ids"]] for row in group))
                yield pa.record_batch(
                    {"song_id": [multi_block_song_id], "loss": losses}
                )
            while songs := list(itertools.islice(group, batch_size)):
                losses = _mean_losses(scorer, [[row["token_ids"] for row in songs]])
                yield pa.record_batch(
                    {"song_id": [row["song_id"] for row in songs], "loss": losses}
                )

    losses = in_replicas(
        inputs,
        n_tasks,
        checkpoint,
        1,
        score,
        "song_id string, loss double",
        "song_id",
        "block_num",
    )
    songs = blocks.filter("starts_song").selectExpr(
        "song_id", "greatest(n_tokens - 1, 0) AS n_targets"
    )
    return songs.join(losses, "song_id", "left")
