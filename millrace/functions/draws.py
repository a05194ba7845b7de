"""Deterministic pseudorandom values.

Each value is a hash of a seed and a row's key. Unlike ``rand()``, it does not depend on partitioning or row
order, so reruns and retried tasks produce the same value.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from millrace.functions.scalars import ColumnOrName

# The five XXH64 prime constants.
_XXHASH64_PRIMES = (
    0x9E3779B185EBCA87,
    0xC2B2AE3D27D4EB4F,
    0x165667B19E3779F9,
    0x85EBCA77C2B2AE63,
    0x27D4EB2F165667C5,
)


def random_key(seed: int, *keys: ColumnOrName) -> Column:
    """Return a seeded 64-bit hash for sorting rows in pseudorandom order."""
    return F.xxhash64(F.lit(seed), *keys)


def uniform(seed: int, *keys: ColumnOrName) -> Column:
    """Return a uniformly distributed double in [0, 1)."""
    return F.shiftrightunsigned(random_key(seed, *keys), 11) / float(2**53)


def random_int_below(bound: Column | int, seed: int, *keys: ColumnOrName) -> Column:
    """Return a pseudorandom integer in [0, bound)."""
    return F.pmod(random_key(seed, *keys), F.lit(bound))


def extend_hashes(hashes: np.ndarray, *values: np.ndarray | int) -> np.ndarray:
    """Compute ``xxhash64(keys, values)`` from ``xxhash64(keys)`` inside a task, for values of type long."""
    prime1, prime2, prime3, prime4, prime5 = _XXHASH64_PRIMES
    state = hashes.astype(np.uint64)
    for value in values:
        lane = np.atleast_1d(value).astype(np.uint64) * prime2
        state = (state + prime5 + 8) ^ ((lane << 31 | lane >> 33) * prime1)
        state = (state << 27 | state >> 37) * prime1 + prime4
        state = (state ^ state >> 33) * prime2
        state = (state ^ state >> 29) * prime3
        state ^= state >> 32
    return state.view(np.int64)
