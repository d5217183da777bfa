"""Deterministic pseudo-random values generated by hashing a row's key columns.

Unlike ``rand``, they do not depend on row order or partitioning, so a retried task produces the same values.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def draw(salt: str, seed: int, *key_cols: str | Column) -> Column:
    """Return a pseudo-random 64-bit integer per key. Different salts give independent values."""
    return F.xxhash64(F.lit(f"{salt}/{seed}"), *key_cols)


def random_int(
    upper_bound: int | Column, salt: str, seed: int, *key_cols: str | Column
) -> Column:
    """Return a pseudo-random integer in ``[0, upper_bound)`` per key."""
    return F.pmod(draw(salt, seed, *key_cols), F.lit(upper_bound))


def uniform(salt: str, seed: int, *key_cols: str | Column) -> Column:
    """Return a uniformly distributed value in ``[0, 1)`` per key."""
    return random_int(2**32, salt, seed, *key_cols) / 2**32


def random_bernoulli(
    probability: float, salt: str, seed: int, *key_cols: str | Column
) -> Column:
    """Return a boolean per key that is true with the given ``probability``."""
    return random_int(2**32, salt, seed, *key_cols) < round(probability * 2**32)
