"""Deterministic pseudorandom values derived from a seed and a row key.

`rand()` depends on partitioning, so its results can change across task retries or clusters.
Hashing the key gives the same value on every evaluation. `salt` separates random streams
that share a seed and a key.
"""

from pyspark.sql import Column
from pyspark.sql.functions import lit, shiftrightunsigned, xxhash64

DEFAULT_SEED = 2022


def seeded_hash(seed: int, salt: str, *key_cols: Column | str) -> Column:
    """Return a uniformly distributed 64-bit hash of the seed, salt and key columns."""
    return xxhash64(lit(f"{seed}:{salt}"), *key_cols)


def seeded_uniform(seed: int, salt: str, *key_cols: Column | str) -> Column:
    """Return a deterministic double, uniformly distributed in [0, 1)."""
    return shiftrightunsigned(seeded_hash(seed, salt, *key_cols), 11) * 2.0**-53
