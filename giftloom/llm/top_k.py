"""Exact top-k inner product search, pruned using the means and standard deviations of vector segments.

For two vectors split into segments of length l, the squared distance is at least the sum over all segments of
l * ((mean - mean')^2 + (std - std')^2) (Hwang, Han and Ahn, 2012). Since 2 * dot(q, x) = |q|^2 + |x|^2 - |q - x|^2,
the inner product is at most the sum of l * (mean * mean' + std * std'). Shorter segments give tighter bounds at a
higher cost.
"""

import math
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from giftloom.llm.tables import stored, select_vectors
from giftloom.llm.vectors import to_padded_matrix, rowwise_dot
from giftloom.models.arrays import column, slices

# Below this squared norm, inner products cannot overflow a long.
MAX_SQUARED_NORM = 2.0**62

# Bounds are widened by this fraction of the product of the norms, which far exceeds any rounding error.
ROUNDING_TOLERANCE = 1e-9

# Batch sizes within a tile. Each candidate batch raises the pruning threshold for the next.
QUERIES_PER_BATCH = 256
CANDIDATES_PER_BATCH = 1024

NO_SCORE = np.iinfo(np.int64).min
MATCH_SCHEMA = "query_id long, vec_id long, score long"


class VectorSummaries(NamedTuple):
    """Integer vectors with their ids, and their segment statistics from coarse to fine."""

    ids: np.ndarray
    vectors: np.ndarray
    levels: list[np.ndarray]


def quantize(embeddings: DataFrame, scale: float = 256) -> DataFrame:
    """Quantize each component x of ``embedding`` to floor(scale * x) and materialize the result as ``vec_id, vector``.

    Drops rows with a null id, vectors that are null or have a null or non-finite component, and vectors whose norm
    is large enough that scores could overflow a long. Rows sharing an id are deduplicated by keeping the minimum
    valid vector. Other columns are ignored.
    """
    scaled = F.transform("vector", lambda x: x.cast("double") * scale)
    squared_norm = F.aggregate(scaled, F.lit(0.0), lambda acc, x: acc + x * x)
    valid_df = select_vectors(embeddings).filter(squared_norm < MAX_SQUARED_NORM)
    return stored(
        valid_df.select(
            "vec_id", F.transform(scaled, lambda x: F.floor(x)).alias("vector")
        ),
        "vectors",
    )


def find_top_k_matches(
    queries: DataFrame,
    candidates: DataFrame,
    count: int,
    segment_lengths: Sequence[int] = (16, 4, 2),
    values_per_block: int = 2**20,
) -> DataFrame:
    """Return each query's top ``count`` matches by inner product as ``query_id, rank, vec_id, score``.

    Both inputs must come from ``quantize``. Ties go to the smaller id. A query never matches its own id, gets fewer
    rows if there are too few candidates, and gets none if the candidate table is empty. Shorter vectors are
    zero-padded.

    Each input is partitioned into blocks of about ``values_per_block`` components. Every pair of a query block and a
    candidate block forms a tile, and tasks emit only each tile's top matches.
    """
    input_stats = [
        df.agg(F.count("*"), F.max(F.size("vector"))).first()
        for df in (queries, candidates)
    ]
    dim = max(1, *(max_dim or 0 for _, max_dim in input_stats))
    query_blocks, candidate_blocks = (
        max(1, math.ceil(num_rows * dim / values_per_block))
        for num_rows, _ in input_stats
    )

    def search(query_table: pa.Table, candidate_table: pa.Table) -> pa.Table:
        return _search_tile(query_table, candidate_table, count, dim, segment_lengths)

    tiled_queries = queries.select(
        _assign_block(query_blocks).alias("row"),
        _explode_all_blocks(candidate_blocks).alias("column"),
        "*",
    )
    tiled_candidates = candidates.select(
        _explode_all_blocks(query_blocks).alias("row"),
        _assign_block(candidate_blocks).alias("column"),
        "*",
    )
    tile_matches = (
        tiled_queries.groupBy("row", "column")
        .cogroup(tiled_candidates.groupBy("row", "column"))
        .applyInArrow(search, MATCH_SCHEMA)
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return tile_matches.select(
        "query_id", rank.alias("rank"), "vec_id", "score"
    ).filter(F.col("rank") <= count)


def compute_segment_statistics(vectors: np.ndarray, segment_length: int) -> np.ndarray:
    """Return summary rows whose inner products are upper bounds on those of ``vectors``.

    Each row holds every segment's mean and standard deviation, scaled by sqrt(segment_length), and a rounding margin.
    """
    padded = np.pad(
        vectors.astype(np.float64), ((0, 0), (0, -vectors.shape[1] % segment_length))
    )
    segments = padded.reshape(len(vectors), -1, segment_length) * math.sqrt(
        segment_length
    )
    margin = np.linalg.norm(padded, axis=1, keepdims=True) * math.sqrt(
        ROUNDING_TOLERANCE
    )
    return np.hstack([segments.mean(axis=2), segments.std(axis=2), margin])


def _assign_block(num_blocks: int) -> Column:
    return F.pmod(F.hash("vec_id"), F.lit(num_blocks))


def _explode_all_blocks(num_blocks: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(num_blocks - 1)))


def _search_tile(
    query_table: pa.Table,
    candidate_table: pa.Table,
    count: int,
    dim: int,
    segment_lengths: Sequence[int],
) -> pa.Table:
    def summarize(batch: pa.Table) -> VectorSummaries:
        vectors = to_padded_matrix(column(batch, "vector"), dim, np.int64)
        return VectorSummaries(
            batch["vec_id"].to_numpy(),
            vectors,
            [compute_segment_statistics(vectors, length) for length in segment_lengths],
        )

    candidate_batches = [
        summarize(batch)
        for batch in slices(candidate_table.sort_by("vec_id"), CANDIDATES_PER_BATCH)
    ]
    matches = [np.empty((3, 0), np.int64)]
    for queries in map(summarize, slices(query_table, QUERIES_PER_BATCH)):
        scores = np.full((len(queries.ids), count), NO_SCORE)
        ids = np.zeros_like(scores)
        for candidates in candidate_batches:
            rows, cols = _prune_candidates(queries, candidates, scores[:, -1])
            exact_scores = rowwise_dot(queries.vectors, rows, candidates.vectors, cols)
            # Candidates are sorted by id, so a strict comparison breaks ties in favor of the smaller id.
            is_better = (exact_scores > scores[rows, -1]) & (
                queries.ids[rows] != candidates.ids[cols]
            )
            scores, ids = _merge_top_k(
                scores,
                ids,
                rows[is_better],
                exact_scores[is_better],
                candidates.ids[cols[is_better]],
            )
        matches.append(
            np.stack(np.broadcast_arrays(queries.ids[:, None], ids, scores))[
                :, scores != NO_SCORE
            ]
        )
    return pa.table(list(np.hstack(matches)), names=["query_id", "vec_id", "score"])


def _prune_candidates(
    queries: VectorSummaries, candidates: VectorSummaries, thresholds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the (query, candidate) index pairs whose upper bound reaches the query's threshold at every level.

    Each level evaluates only the queries and candidates that still have an unpruned pair.
    """
    rows = np.arange(len(queries.ids))
    cols = np.arange(len(candidates.ids))
    mask = np.ones((len(rows), len(cols)), bool)
    for query_stats, candidate_stats in zip(queries.levels, candidates.levels):
        mask &= query_stats[rows] @ candidate_stats[cols].T >= thresholds[rows, None]
        active_rows = mask.any(axis=1)
        active_cols = mask.any(axis=0)
        rows = rows[active_rows]
        cols = cols[active_cols]
        mask = mask[active_rows].compress(active_cols, axis=1)
    row_indices, col_indices = np.nonzero(mask)
    return rows[row_indices], cols[col_indices]


def _merge_top_k(
    scores: np.ndarray,
    ids: np.ndarray,
    rows: np.ndarray,
    new_scores: np.ndarray,
    new_ids: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Merge in new matches for the queries indexed by ``rows``, and return each query's top-k scores and ids."""
    num_queries, k = scores.shape
    rows = np.r_[np.repeat(np.arange(num_queries), k), rows]
    scores = np.r_[scores.ravel(), new_scores]
    ids = np.r_[ids.ravel(), new_ids]
    order = np.lexsort((ids, ~scores, rows))
    top_indices = order[
        np.searchsorted(rows[order], np.arange(num_queries))[:, None] + np.arange(k)
    ]
    return scores[top_indices], ids[top_indices]
