"""Deterministic hash-based sampling that depends only on a seed and a row's key.

Unlike `rand()` or `randomSplit`, results are stable across partitioning, row order and task
retries.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_SEED = 42
VALIDATION_FRACTION = 0.2


def random_key(namespace: str, seed: int, *keys: str) -> Column:
    """Return a 64-bit pseudorandom number per key. Different namespaces are independent."""
    return F.xxhash64(F.lit(f"{namespace}:{seed}"), *keys)


def uniform(namespace: str, seed: int, *keys: str) -> Column:
    """Return a uniform pseudorandom number in [0, 1) per key."""
    return F.shiftrightunsigned(random_key(namespace, seed, *keys), 11) / float(1 << 53)


def is_held_out(
    *keys: str, share: float = VALIDATION_FRACTION, seed: int = DEFAULT_SEED
) -> Column:
    """Check whether a row belongs to the validation split."""
    return uniform("split", seed, *keys) < share


def get_split_name(held_out: Column) -> Column:
    """Return `validation` for held-out rows and `train` otherwise."""
    return F.when(held_out, "validation").otherwise("train")
