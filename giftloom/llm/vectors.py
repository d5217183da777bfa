"""Array arithmetic on embeddings, for use inside tasks."""

import numpy as np
import pyarrow as pa

# Pairs of rows are gathered in parts of about so many components, which stay in a core's cache.
VALUES_PER_PART = 2**15


def to_padded_matrix(lists: pa.ListArray, width: int, dtype: type) -> np.ndarray:
    """``lists`` as the rows of a matrix, filled up with zeros."""
    matrix = np.zeros((len(lists), width), dtype)
    matrix[np.arange(width) < lists.value_lengths().to_numpy()[:, None]] = (
        lists.flatten().to_numpy()
    )
    return matrix


def rowwise_dot(
    left: np.ndarray, left_rows: np.ndarray, right: np.ndarray, right_rows: np.ndarray
) -> np.ndarray:
    """The inner product of each pair of rows."""
    products = np.empty(len(left_rows), left.dtype)
    step = max(1, VALUES_PER_PART // left.shape[1])
    for start in range(0, len(products), step):
        part = slice(start, start + step)
        np.einsum(
            "ij,ij->i",
            left.take(left_rows[part], 0),
            right.take(right_rows[part], 0),
            out=products[part],
        )
    return products
