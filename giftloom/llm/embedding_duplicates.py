"""Groups near-duplicate embeddings using an exact similarity join in low-dimensional subspaces.

Unit vectors with a cosine similarity of at least t are within a squared distance of 2 - 2t. After rotating them and
splitting their coordinates into m blocks, the pigeonhole principle puts them within 1/m of that bound in at least one
block. Each block is therefore range-joined on its own grid, and candidate pairs are verified on the full vectors. A
pair is counted only in the first block that matches it, so edges are counted locally and the full edge list is never
materialized.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import cycle

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from giftloom.llm import buffers
from giftloom.llm.components import connected_components, union_sets
from giftloom.llm.tables import skew_join_summary, stored, select_vectors
from giftloom.llm.vectors import to_padded_matrix, rowwise_dot
from giftloom.models.arrays import column, to_lists

# Rotated coordinates are computed exactly from multiples of 1/FINE_QUANTIZATION_SCALE, then quantized to multiples of
# 1/QUANTIZATION_SCALE. Distances are therefore identical across tasks and exactly representable in float32.
QUANTIZATION_SCALE = 2**10
FINE_QUANTIZATION_SCALE = 2**24

VECTORS_PER_BATCH = 64
CELL_KEYS = ["subspace", "cell"]


@dataclass(frozen=True)
class Subspaces:
    """A rotation matrix, the maximum squared distance per block (``budget``) and per-axis grid lines (``lines``)."""

    rotation: np.ndarray
    block_width: int
    budget: int
    lines: tuple[np.ndarray, ...] = ()

    @classmethod
    def draw(
        cls, dim: int, block_width: int, min_cosine: float, seed: int
    ) -> "Subspaces":
        num_blocks = math.ceil(dim / block_width)
        rotation = np.linalg.qr(
            np.random.default_rng(seed).normal(size=(num_blocks * block_width, dim))
        )[0].T
        # Quantization changes the difference between two coordinates by at most slightly more than one unit.
        radius = QUANTIZATION_SCALE * math.sqrt(
            (2 - 2 * min_cosine) / num_blocks
        ) + 1.1 * math.sqrt(block_width)
        return cls(
            np.rint(rotation * FINE_QUANTIZATION_SCALE),
            block_width,
            math.ceil(radius**2),
        )

    def with_grid(self, sample: pa.ListArray, num_splits: int) -> "Subspaces":
        """Fit a grid by bisecting each block's cells ``num_splits`` times at sample quantiles, cycling through axes."""
        coordinates = np.hstack(self.project(self.matrix(sample))).T
        num_bins = cycle(
            2 ** len(range(axis, num_splits, self.block_width))
            for axis in range(self.block_width)
        )
        return replace(
            self,
            lines=tuple(
                np.quantile(x, np.arange(1, n) / n)
                for x, n in zip(coordinates, num_bins)
            ),
        )

    def matrix(self, vectors: pa.ListArray) -> np.ndarray:
        """Convert vectors to a float64 matrix, scaled by powers of two to avoid overflow or underflow when squared."""
        matrix = to_padded_matrix(vectors, len(self.rotation), np.float64)
        return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])

    def project(self, matrix: np.ndarray) -> np.ndarray:
        """Normalize, rotate and quantize the vectors. The result is indexed by subspace, vector and coordinate."""
        normalized = np.rint(
            matrix
            / np.linalg.norm(matrix, axis=1, keepdims=True)
            * FINE_QUANTIZATION_SCALE
        )
        rotated = np.rint(
            normalized
            @ self.rotation
            * (QUANTIZATION_SCALE / FINE_QUANTIZATION_SCALE**2)
        )
        return np.stack(
            np.hsplit(rotated, rotated.shape[1] // self.block_width), dtype=np.float32
        )

    def cells(
        self, subspace: int, points: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Assign each point to the cell containing it (its primary cell) and to higher-numbered cells within range.

        Return the row indices into ``points``, the cell ids and a mask of the primary assignments.
        """
        rows, radius = np.arange(len(points)), math.sqrt(self.budget)
        primary_cells, cells, sq_dists = (
            np.zeros_like(rows),
            np.zeros_like(rows),
            np.zeros(len(rows)),
        )
        for x, lines in zip(
            points.T.astype(np.float64), self.lines[subspace * self.block_width :]
        ):
            primary_bin, min_bin, max_bin = (
                np.searchsorted(lines, x + shift)
                for shift in (0, -radius - 1, radius + 1)
            )
            counts = (max_bin - min_bin + 1)[rows]
            bins = buffers.ranges(min_bin[rows], counts)
            rows, cells, sq_dists = (
                np.repeat(values, counts) for values in (rows, cells, sq_dists)
            )
            bin_edges = np.r_[-np.inf, lines, np.inf]
            sq_dists += (
                x[rows] - x[rows].clip(bin_edges[bins], bin_edges[bins + 1])
            ) ** 2
            primary_cells, cells = (
                primary_cells * (len(lines) + 1) + primary_bin,
                cells * (len(lines) + 1) + bins,
            )
            is_candidate = (sq_dists <= self.budget) & (cells >= primary_cells[rows])
            rows, cells, sq_dists = (
                rows[is_candidate],
                cells[is_candidate],
                sq_dists[is_candidate],
            )
        return rows, cells, cells == primary_cells[rows]


def find_duplicate_groups(
    embeddings: DataFrame,
    min_cosine: float = 0.9,
    block_width: int = 8,
    rows_per_cell: int = 8192,
    sample_size: int = 4096,
    seed: int = 0,
) -> DataFrame:
    """Group near-duplicate embeddings and return ``vec_id, n_links, component_id, kept``.

    The smallest id in each component is its ``component_id`` and is marked ``kept``. Two vectors are linked if and only
    if their double-precision cosine similarity is at least ``min_cosine``. The other parameters affect only
    performance. Grids are fitted on at most ``sample_size`` vectors and target ``rows_per_cell`` rows per cell; larger
    cells are split across tasks. Identical vectors are deduplicated before the join.

    Vectors that are null, empty or zero, or contain a null or non-finite element, have no links. Shorter vectors are
    zero-padded. Rows with a null id are dropped, and rows that share an id are deduplicated to the smallest of their
    valid vectors. Other columns are ignored.
    """
    vectors = stored(select_vectors(embeddings), "vectors")
    nonzero = vectors.filter(F.exists("vector", lambda x: x != 0))
    distinct = nonzero.groupBy("vector").agg(
        F.min("vec_id").alias("node"), F.count("*").alias("copies")
    )
    distinct = stored(distinct, "distinct-vectors")
    num_vectors, dim = distinct.agg(F.count("*"), F.max(F.size("vector"))).first()

    space = Subspaces.draw(dim or 1, block_width, min_cosine, seed)
    if num_vectors > rows_per_cell:
        sample = (
            distinct.orderBy(F.xxhash64("node", F.lit(seed)))
            .limit(sample_size)
            .toArrow()
        )
        space = space.with_grid(
            column(sample, "vector"), math.ceil(math.log2(num_vectors / rows_per_cell))
        )
    matches = stored(
        _join_in_tiles(distinct, space, min_cosine, rows_per_cell), "vector-links"
    )

    degrees = matches.groupBy("node").agg(F.sum("links").alias("links"))
    components = connected_components(matches.select("node", "other"))
    groups = distinct.join(degrees, "node", "left").join(components, "node", "left")
    labeled = skew_join_summary(
        nonzero, stored(groups, "vector-groups"), ["vector"], "copies"
    ).drop("vector")
    component_id = F.coalesce("component", "node", "vec_id")
    return vectors.join(labeled, "vec_id", "left").select(
        "vec_id",
        (F.zeroifnull("links") + F.zeroifnull(F.col("copies") - 1)).alias("n_links"),
        component_id.alias("component_id"),
        (component_id == F.col("vec_id")).alias("kept"),
    )


def _join_in_tiles(
    vectors: DataFrame, space: Subspaces, min_cosine: float, rows_per_cell: int
) -> DataFrame:
    """Return ``node, links, other``: each matched vector with its degree and its component root within each tile."""

    @F.arrow_udf("array<struct<subspace: long, cell: long, at_home: boolean>>")
    def assign_cells_udf(batch: pa.Array) -> pa.Array:
        return _assign_cells(batch, space)

    with_cells = stored(
        vectors.withColumn("visits", assign_cells_udf("vector")), "routes"
    )
    assignments = with_cells.select(*vectors.columns, F.inline("visits"))
    cell_sizes = assignments.groupBy(CELL_KEYS).agg(
        F.count_if("at_home").alias("hosts"), F.count("*").alias("size")
    )
    assignments = skew_join_summary(
        assignments, stored(cell_sizes.filter("hosts > 0"), "cells"), CELL_KEYS, "size"
    )

    # Hash a cell's primary vectors into buckets and its replicas into higher-numbered ones. Each bucket is compared with
    # the primary buckets up to and including itself, so any pair with a primary vector is compared in exactly one tile.
    primary_buckets = F.ceil(F.col("hosts") / rows_per_cell)
    replica_buckets = F.ceil((F.col("size") - F.col("hosts")) / rows_per_cell)

    def hash_bucket(num_buckets: Column) -> Column:
        return F.pmod(F.xxhash64("node"), num_buckets)

    bucket = F.when(F.col("at_home"), hash_bucket(primary_buckets)).otherwise(
        primary_buckets + hash_bucket(replica_buckets)
    )
    bucketed = assignments.withColumn("part", bucket)
    # A primary bucket is self-joined in the tile it shares with the next bucket, to avoid shuffling an extra copy.
    limit = F.when(
        F.col("at_home"),
        F.greatest(primary_buckets + replica_buckets, F.col("part") + 2),
    ).otherwise(primary_buckets)
    paired = bucketed.withColumn(
        "with",
        F.explode(F.array_remove(F.sequence(F.lit(0), limit - 1), F.col("part"))),
    )
    tile_keys = F.least("part", "with").alias("host"), F.greatest("part", "with").alias(
        "guest"
    )
    tiles = paired.select(*vectors.columns, *CELL_KEYS, "part", *tile_keys)
    return tiles.groupBy(*CELL_KEYS, "host", "guest").applyInArrow(
        lambda tile: _find_tile_edges(tile, space, min_cosine),
        "node long, links long, other long",
    )


def _assign_cells(vectors: pa.ListArray, space: Subspaces) -> pa.ListArray:
    assignments = [
        space.cells(subspace, points)
        for subspace, points in enumerate(space.project(space.matrix(vectors)))
    ]
    rows, cells, is_primary = map(np.concatenate, zip(*assignments))
    subspaces = np.repeat(
        np.arange(len(assignments)),
        [len(subspace_rows) for subspace_rows, _, _ in assignments],
    )
    entries = pa.StructArray.from_arrays(
        [subspaces, cells, is_primary], [*CELL_KEYS, "at_home"]
    )
    return to_lists(np.bincount(rows), entries.take(np.argsort(rows, kind="stable")))


def _find_tile_edges(tile: pa.Table, space: Subspaces, min_cosine: float) -> pa.Table:
    subspace, build_bucket, probe_bucket = (
        tile[name][0].as_py() for name in ("subspace", "host", "guest")
    )
    nodes, copies, buckets = (
        tile[name].to_numpy() for name in ("node", "copies", "part")
    )
    matrix = space.matrix(column(tile, "vector"))
    points = space.project(matrix)
    sq_norms = np.einsum("ij,ij->i", matrix, matrix)
    build_rows = np.flatnonzero(buckets == build_bucket)
    probe_rows = np.flatnonzero(buckets == probe_bucket)

    degrees = np.zeros(len(nodes), np.int64)
    roots = np.arange(len(nodes))
    for rows in (
        [probe_rows, build_rows] if probe_bucket == build_bucket + 1 else [probe_rows]
    ):
        for left, right in _find_pairs_within_distance(
            points[subspace], rows, build_rows, space.budget
        ):
            for earlier_points in points[:subspace]:
                diffs = earlier_points.take(left, 0) - earlier_points.take(right, 0)
                is_new = np.einsum("ij,ij->i", diffs, diffs) > space.budget
                left, right = left[is_new], right[is_new]
            cosines = rowwise_dot(matrix, left, matrix, right) / np.sqrt(
                sq_norms[left] * sq_norms[right]
            )
            left = left[cosines >= min_cosine]
            right = right[cosines >= min_cosine]
            np.add.at(degrees, left, copies[right])
            np.add.at(degrees, right, copies[left])
            union_sets(roots, left, right)
    return pa.table({"node": nodes, "links": degrees, "other": nodes[roots]}).filter(
        degrees > 0
    )


def _find_pairs_within_distance(
    points: np.ndarray, probe_rows: np.ndarray, build_rows: np.ndarray, max_sq_dist: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each pair of rows within squared distance ``max_sq_dist`` once, using a plane sweep on the last axis."""
    is_self_join = probe_rows is build_rows
    sweep_keys = points[:, -1]
    radius = math.isqrt(max_sq_dist)
    probe_rows, build_rows = (
        rows[np.argsort(sweep_keys[rows], kind="stable")]
        for rows in (probe_rows, build_rows)
    )
    sq_norms = np.einsum("ij,ij->i", points, points)
    ones = np.ones(len(points), np.float32)
    # Augment the points so that the dot product of an lhs row and an rhs row is their squared distance.
    lhs = np.c_[-2 * points, sq_norms, ones]
    rhs = np.c_[points, ones, sq_norms][build_rows]
    build_keys = sweep_keys[build_rows]
    for start in range(0, len(probe_rows), VECTORS_PER_BATCH):
        batch = probe_rows[start : start + VECTORS_PER_BATCH]
        lo, hi = np.searchsorted(
            build_keys,
            [sweep_keys[batch[0]] - radius, sweep_keys[batch[-1]] + radius + 1],
        )
        lo = start if is_self_join else lo
        left, right = np.divmod(
            np.flatnonzero(lhs[batch] @ rhs[lo:hi].T <= max_sq_dist), max(hi - lo, 1)
        )
        selected = left < right if is_self_join else slice(None)
        yield batch[left[selected]], build_rows[lo + right[selected]]
