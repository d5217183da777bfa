"""Connected components of a graph using local contraction (Łącki, Mirrokni and Włodarczyk, 2018)."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from giftloom.llm.tables import skew_join_summary, stored

# The graph is contracted across the cluster until at most this many edges remain, then solved in a single task.
EDGES_PER_TASK = 1_000_000


def union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge the union-find sets of each index pair in place. ``roots`` maps each index to the smallest in its set."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents


def connected_components(
    edges: DataFrame, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return ``node, component``, labeling each node with the smallest node id in its connected component.

    ``edges`` must be a materialized table of ``node, other``.
    """
    leaders_by_round = []
    while edges.count() > links_per_task:
        leaders_by_round.append(_select_leaders(edges, seed=len(leaders_by_round)))
        edges = _contract_edges(edges, leaders_by_round[-1])
    labels = stored(
        edges.coalesce(1).mapInArrow(
            _find_local_components, "node long, component long"
        ),
        "components",
    )
    for leaders in reversed(leaders_by_round):
        labels = _propagate_labels(labels, leaders)
    return _relabel_by_min_node(labels) if leaders_by_round else labels


def _select_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Assign each node a leader: the node with the lowest seeded hash among itself and its neighbors."""
    endpoints = edges.select(
        F.explode(F.array("node", "other")).alias("end"), "node", "other"
    )
    candidate = F.least(
        *[
            F.struct(F.xxhash64(name, F.lit(seed)), F.col(name).alias("id"))
            for name in ("node", "other")
        ]
    )
    leaders = endpoints.groupBy("end").agg(
        F.min(candidate)["id"].alias("leader"), F.count("*").alias("degree")
    )
    return stored(leaders, "leaders")


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    for endpoint, other_endpoint in (("node", "other"), ("other", "node")):
        with_leaders = skew_join_summary(
            edges.withColumnRenamed(endpoint, "end"), leaders, ["end"], "degree"
        )
        edges = with_leaders.select(
            F.col("leader").alias(endpoint), other_endpoint
        ).distinct()
    normalized = edges.select(
        F.greatest("node", "other").alias("node"),
        F.least("node", "other").alias("other"),
    )
    return stored(normalized.filter("node != other").distinct(), "links")


def _propagate_labels(labels: DataFrame, leaders: DataFrame) -> DataFrame:
    """Propagate each leader's label to its members. A leader with no remaining edges uses its own id as the label."""
    sizes = (
        leaders.groupBy("leader")
        .count()
        .join(labels.withColumnRenamed("node", "leader"), "leader", "left")
    )
    members = skew_join_summary(leaders, stored(sizes, "labels"), ["leader"], "count")
    return members.select(
        F.col("end").alias("node"), F.coalesce("component", "leader").alias("component")
    )


def _relabel_by_min_node(labels: DataFrame) -> DataFrame:
    min_nodes = labels.groupBy("component").agg(
        F.min("node").alias("least"), F.count("*").alias("count")
    )
    with_min_node = skew_join_summary(
        labels, stored(min_nodes, "names"), ["component"], "count"
    )
    return stored(
        with_min_node.select("node", F.col("least").alias("component")), "components"
    )


def _find_local_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    edge_arrays = [np.stack([batch["node"], batch["other"]]) for batch in batches]
    if edge_arrays:
        nodes, endpoint_indices = np.unique(np.hstack(edge_arrays), return_inverse=True)
        roots = np.arange(len(nodes))
        union_sets(roots, *endpoint_indices.reshape(2, -1))
        yield pa.record_batch({"node": nodes, "component": nodes[roots]})
