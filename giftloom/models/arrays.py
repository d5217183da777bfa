"""Conversions between Arrow batches and the dense arrays that tasks compute with.

An account's vector is its features, its bias and 1; an item's is its features, 1 and its bias. One matrix
product of the two therefore gives complete scores.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

Rows = pa.Table | pa.RecordBatch


class FactorSide(NamedTuple):
    """The key of accounts or of items, and where their vectors keep the bias and the 1."""

    key: str
    key_type: str
    bias_at: int
    one_at: int


ACCOUNTS = FactorSide("account_id", "bigint", bias_at=-2, one_at=-1)
ITEMS = FactorSide("item", "string", bias_at=-1, one_at=-2)

# Accounts meet the items in blocks of about this many pairs, which stay in a core's cache.
PAIRS_PER_BLOCK = 2**18
MIN_ACCOUNTS_PER_BLOCK = 32

# Long rows are searched in stretches of columns, which pays from this length of a stretch on.
MIN_SEGMENT_LENGTH = 16


def accounts_per_block(item_count: int, pairs: int = PAIRS_PER_BLOCK) -> int:
    """How many accounts make about so many ``pairs`` with the items."""
    return max(MIN_ACCOUNTS_PER_BLOCK, pairs // max(item_count, 1))


def slices(rows: Rows, size: int) -> Iterator[Rows]:
    """``rows`` in pieces of at most ``size``."""
    return (rows.slice(start, size) for start in range(0, rows.num_rows, size))


def column(rows: Rows, name: str) -> pa.Array:
    """A column as one array, whether it comes from a table or a batch."""
    values = rows[name]
    return values.combine_chunks() if isinstance(values, pa.ChunkedArray) else values


def to_matrix(lists: pa.ListArray) -> np.ndarray:
    """Lists of one length as the rows of a new matrix."""
    values = np.array(lists.flatten())
    return values.reshape(len(lists), len(values) // max(len(lists), 1))


def from_matrix(matrix: np.ndarray) -> pa.ListArray:
    """The rows of ``matrix`` as lists of doubles."""
    return to_lists(
        np.full(len(matrix), matrix.shape[1]), pa.array(matrix.ravel(), pa.float64())
    )


def to_vectors(
    rows: Rows, side: FactorSide, features: str = "features", bias: str = "bias"
) -> np.ndarray:
    """One vector per row, from a list column and a bias column."""
    vectors = np.c_[to_matrix(column(rows, features)), np.ones((rows.num_rows, 2))]
    vectors[:, side.bias_at] = column(rows, bias).to_numpy()
    return vectors


def from_vectors(vectors: np.ndarray, side: FactorSide) -> tuple[pa.Array, pa.Array]:
    """The feature lists and biases in ``vectors``."""
    return from_matrix(vectors[:, :-2]), pa.array(
        vectors[:, side.bias_at], pa.float64()
    )


def to_lists(lengths: np.ndarray, values: pa.Array) -> pa.ListArray:
    """``values`` cut into lists of the given lengths."""
    return pa.ListArray.from_arrays(
        pa.array(np.r_[0, np.cumsum(lengths)], pa.int32()), values
    )


def locate_cells(accounts: Rows, names: pa.Array) -> tuple[np.ndarray, pa.StructArray]:
    """The accounts' cells for the items in ``names``, and their flat places in an account-by-item array."""
    lists = column(accounts, "cells")
    cells = lists.flatten()
    rows = np.repeat(np.arange(len(lists)), lists.value_lengths().fill_null(0))
    columns = pc.index_in(cells.field("item"), names).fill_null(-1).to_numpy()
    known = columns >= 0
    return (rows * len(names) + columns)[known], cells.filter(known)


def top_k_columns(scores: np.ndarray, count: int) -> np.ndarray:
    """Per row, the columns of the ``count`` highest scores: best first, and the leftmost first on ties.

    They all lie in the ``count`` stretches of the row with the highest maxima, so a long row is read only once.
    """
    width = scores.shape[1]
    stretch = math.isqrt(width // count)
    if stretch < MIN_SEGMENT_LENGTH:
        return _top_k_full_scan(scores, min(count, width))
    maxima = np.maximum.reduceat(scores, np.arange(0, width, stretch), axis=1)
    starts = np.sort(_top_k_full_scan(maxima, count)) * stretch
    columns = (starts[:, :, None] + np.arange(stretch)).reshape(len(scores), -1)
    narrowed = np.where(
        columns < width, np.take_along_axis(scores, columns % width, axis=1), -np.inf
    )
    return np.take_along_axis(columns, _top_k_full_scan(narrowed, count), axis=1)


def _top_k_full_scan(scores: np.ndarray, count: int) -> np.ndarray:
    floor = np.partition(scores, -count, axis=1)[:, [-count]]
    above, level = scores > floor, scores == floor
    room = count - above.sum(axis=1, keepdims=True)
    crowded = level.sum(axis=1) > room[:, 0]
    level[crowded] &= level[crowded].cumsum(axis=1) <= room[crowded]
    columns = np.nonzero(above | level)[1].reshape(-1, count)
    order = np.argsort(
        -np.take_along_axis(scores, columns, axis=1), axis=1, kind="stable"
    )
    return np.take_along_axis(columns, order, axis=1)


def sigmoid(values: np.ndarray) -> np.ndarray:
    """The logistic function, in a form that cannot overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def softplus(values: np.ndarray) -> np.ndarray:
    """ln(1 + e^x), in a form that cannot overflow."""
    return np.maximum(values, 0) + np.log1p(np.exp(-np.abs(values)))
