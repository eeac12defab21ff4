"""Deterministic pseudo-random values derived by hashing a seed and a row key.

Unlike `rand()`, they do not depend on partitioning, so task retries and reruns produce the same values.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_SEED = 1234


def shuffle_key(
    seed: int | str = DEFAULT_SEED, key: Column | str = "image_id"
) -> Column:
    """Return a hex digest to use as an ascending sort key for the random order defined by `seed`."""
    return F.md5(F.concat(F.lit(f"{seed}:"), key))


def random_bits(seed: int | str, n_bits: int, *keys: Column | str) -> Column:
    """Return a uniform random integer of `n_bits` bits (at most 63)."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(str(seed)), *keys), 64 - n_bits)


def random_uniform(seed: int | str, *keys: Column | str) -> Column:
    """Return a uniform random value in [0, 1)."""
    return random_bits(seed, 53, *keys) / float(1 << 53)


def random_int_below(seed: int | str, limit: Column, *keys: Column | str) -> Column:
    """Return a uniform random integer in [0, `limit`)."""
    return F.least(F.floor(random_uniform(seed, *keys) * limit), limit - 1)
