"""Word shingle sets and their SetSketch registers (Ertl, 2021).

Each element draws an exponential random variable per register, and each register stores the truncated logarithm of
the set's minimum draw. The sketch of a union is therefore the element-wise maximum of the sketches, and the
probability that two registers match approximates the Jaccard similarity of their sets.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from giftloom.llm import buffers
from giftloom.models.draws import GOLDEN_GAMMA, mix64

# The paper's parameters for 16-bit registers: the logarithm base and the rate of the exponential distribution.
BASE = 1.001
RATE = 20

# A pair is pruned without verification only if its registers are e^14 times more likely under the estimate than at
# the threshold. The false negative rate for pairs at the threshold is about one in ten million.
MAX_LOG_ODDS = 14


class ShingleSets(NamedTuple):
    """Sorted sets of 64-bit shingle hashes concatenated into one array, and the size of each set."""

    members: np.ndarray
    sizes: np.ndarray


def build_shingle_sets(texts: pa.Array, shingle_size: int) -> ShingleSets:
    """Hash the distinct word n-grams of each ASCII-lowercased text. Fewer than ``shingle_size`` words form one."""
    data, offsets = buffers.to_bytes(pc.ascii_lower(texts))
    starts, lengths, word_counts = buffers.runs(buffers.is_word_byte(data), offsets)
    # Pad each text with zeros so that its shingles do not extend into the next text.
    padded_offsets = buffers.lengths_to_offsets(word_counts + shingle_size)
    word_hashes = np.zeros(padded_offsets[-1] + shingle_size, np.uint64)
    word_hashes[buffers.ranges(padded_offsets[:-1], word_counts)] = buffers.hash_spans(
        data, starts, lengths
    )
    shingles = word_hashes[: padded_offsets[-1]]
    for shift in range(1, shingle_size):
        shingles = mix64(shingles) + word_hashes[shift : shift + padded_offsets[-1]]

    sizes = np.where(word_counts > 0, np.maximum(word_counts - shingle_size + 1, 1), 0)
    return ShingleSets(
        *buffers.distinct_by_row(
            shingles[buffers.ranges(padded_offsets[:-1], sizes)], sizes
        )
    )


def sketch(sets: ShingleSets, size: int) -> np.ndarray:
    """Compute ``size`` registers for each set. Empty sets get all zeros.

    Each element generates its draws in ascending order, as exponentially spaced points assigned to random registers.
    It stops once its draws exceed the minimum in every register of its set, usually after one or two points.
    """
    min_draws = np.full((len(sets.sizes), size), np.inf)
    set_indices = np.repeat(np.arange(len(min_draws)), sets.sizes)
    states = sets.members
    last_points = np.zeros(len(set_indices))
    while len(set_indices):
        increments = (
            np.arange(1, 2 + min_draws.size // len(set_indices), dtype=np.uint64)[
                :, None
            ]
            * GOLDEN_GAMMA
        )
        draws = mix64(states + increments)
        points = -np.log(((draws >> 32).view(np.int64) + 0.5) / 2**32)
        points[0] += last_points
        if len(points) > 1:
            points = points.cumsum(axis=0)
        register_indices = ((draws & 0xFFFFFFFF) * size >> 32).view(np.int64)
        np.minimum.at(
            min_draws.ravel(),
            (register_indices + set_indices * size).ravel(),
            points.ravel(),
        )
        active = np.flatnonzero(points[-1] < min_draws.max(axis=1)[set_indices])
        set_indices = set_indices[active]
        states = states[active] + increments[-1]
        last_points = points[-1][active]
    draws = np.minimum(min_draws / (RATE * size), BASE)
    return (
        np.floor(1 - np.log(draws) / np.log(BASE)).clip(0, 2**16 - 1).astype(np.uint16)
    )


def compute_band_keys(registers: np.ndarray, num_bands: int) -> np.ndarray:
    """Compute one hash key per LSH band of consecutive registers."""
    keys = mix64(np.arange(1, num_bands + 1, dtype=np.uint64))
    for values in np.moveaxis(registers.reshape(len(registers), num_bands, -1), 2, 0):
        keys = mix64(keys + values)
    return keys.view(np.int64)


def estimate_similarity(
    registers: np.ndarray,
    size: int,
    other_registers: np.ndarray,
    other_sizes: np.ndarray,
    threshold: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Return a set's maximum-likelihood Jaccard similarity to each other set, and its log odds versus ``threshold``.

    Let u and v be each set's fraction of their combined size. For a base this close to 1, a register is higher than
    its counterpart with probability u - v*J, lower with probability v - u*J, and equal with probability J.
    """
    num_higher = (registers > other_registers).sum(axis=1)
    num_lower = (registers < other_registers).sum(axis=1)
    num_equal = len(registers) - num_higher - num_lower
    u = size / (size + other_sizes)
    v = 1 - u
    u_term = u * u * (num_equal + num_lower)
    v_term = v * v * (num_equal + num_higher)
    sqrt_discriminant = np.sqrt(
        (u_term - v_term) ** 2 + 4 * num_higher * num_lower * (u * v) ** 2
    )
    estimate = (u_term + v_term - sqrt_discriminant) / (2 * len(registers) * u * v)

    hypotheses = np.array([estimate, np.full_like(estimate, threshold)])
    probs = np.maximum([u - v * hypotheses, v - u * hypotheses, hypotheses], 1e-300)
    return estimate, (
        np.log(probs[:, 0] / probs[:, 1]) * [num_higher, num_lower, num_equal]
    ).sum(axis=0)
