"""Deterministic random numbers derived only from a seed and a key, so results do not depend on partitioning."""

import hashlib

import numpy as np
import pyarrow as pa

# SplitMix64 generator constants.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to unsigned 64-bit integers."""
    values = values ^ (values >> 30)
    values *= MULTIPLIERS[0]
    values ^= values >> 27
    values *= MULTIPLIERS[1]
    values ^= values >> 31
    return values


def seed_streams(keys: np.ndarray | pa.Array, *namespace: int | str) -> np.ndarray:
    """Return a random stream seed per account id or item name. Different namespaces give independent streams."""
    keys = np.asarray(keys)
    int_keys = (
        np.array([_digest(name) for name in keys], np.uint64)
        if keys.dtype == object
        else keys.astype(np.uint64)
    )
    return mix64(int_keys ^ np.uint64(_digest("/".join(map(str, namespace)))))


def draw(seeds: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the random 64-bit integers at the given offsets in the seeded streams."""
    return mix64(seeds + GOLDEN_GAMMA * (offsets + 1).astype(np.uint64))


def _digest(text: str) -> int:
    return int.from_bytes(hashlib.blake2b(text.encode(), digest_size=8).digest())
