"""Key hashing functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def key_hash(*columns: Column | str) -> Column:
    """Return a 64-bit hash of a composite key that is sensitive to the position of nulls.

    Spark's hash functions skip nulls, so (null, 'a') and ('a', null) would otherwise collide.
    """
    return F.xxhash64(*columns, *map(F.isnull, columns))


def stable_fraction(key: Column | str, seed: int) -> Column:
    """Hash the key and seed to a deterministic, uniformly distributed value in [0, 1)."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), key), 11) / float(2**53)
