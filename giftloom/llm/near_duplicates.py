"""Clusters near-duplicate texts using SetSketch LSH banding, joint similarity estimation and exact verification.

Documents with a matching band share a bucket. Candidate pairs are never materialized, since a bucket may hold a third
of the corpus. Instead, documents are partitioned into blocks of bounded weight, and each task compares one block with
itself or with another. It skips pairs that are already connected and returns only a spanning forest.

1. Identical shingle sets are deduplicated to one canonical document.
2. Each block is compared with itself and with its members' anchors, the lowest-id documents of their largest buckets.
   This resolves small clusters, and connects most of a large one at a cost linear in its size.
3. Buckets that still span multiple blocks and components are resolved exactly. Large components now get dedicated
   blocks, so that they are compared only with documents outside the component.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from giftloom.llm import buffers, set_sketch
from giftloom.llm.components import connected_components
from giftloom.llm.tables import skew_join_summary, stored, select_texts
from giftloom.models.arrays import column, to_lists
from giftloom.runtime import can_broadcast, prefilter, run_concurrently

BYTES_PER_BATCH = 2**19

# Candidates are verified most similar first, in growing batches, since each new edge may make the rest redundant.
INITIAL_CANDIDATES = 8

SKETCH_SCHEMA = "doc_id long, n_shingles long, fingerprint binary, buckets array<long>"


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH settings for near-duplicate detection.

    A pair at the threshold t shares no band with probability (1 - t^rows)^bands, which is 1.3e-7 by default. A block
    holds about ``block_weight`` shingles and registers; this bounds task memory and does not affect the result.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 40
    rows: int = 5
    block_weight: int = 500_000

    @property
    def registers(self) -> int:
        return self.bands * self.rows


def find_near_duplicate_groups(
    documents: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id, n_shingles, component_id, kept`` per row. A component's lowest id identifies it and is kept.

    Words are split on ASCII whitespace, with A-Z lowercased. Documents are connected if the Jaccard similarity of
    their full shingle sets, regardless of size, meets the threshold. A text shorter than a shingle counts as one
    shingle. Null, empty and blank texts have no shingles and never match. Rows with a null id never match either, and
    are kept with a null component. Rows that share an id are treated as versions of one document and share its
    component. Other columns are ignored.
    """
    texts = select_texts(documents)
    sketches = stored(
        texts.mapInArrow(
            lambda batches: _compute_sketches(batches, config), SKETCH_SCHEMA
        ),
        "sketches",
    )
    valid_sketches = sketches.filter("doc_id IS NOT NULL AND n_shingles > 0")
    canonical_ids = valid_sketches.groupBy("fingerprint").agg(
        F.min("doc_id").alias("original"), F.count("*").alias("copies")
    )
    canonical_ids = stored(canonical_ids.filter("copies > 1"), "originals")
    exact_duplicates = skew_join_summary(
        valid_sketches.select("fingerprint", "doc_id"),
        canonical_ids,
        ["fingerprint"],
        "copies",
    )
    exact_duplicates = stored(
        exact_duplicates.filter("doc_id != original").distinct(), "copies"
    )

    distinct_sketches = valid_sketches.join(
        exact_duplicates, ["doc_id", "fingerprint"], "left_anti"
    )
    edges = exact_duplicates.select(
        F.col("doc_id").alias("node"), F.col("original").alias("other")
    )
    components = _find_document_components(
        edges.unionByName(_find_near_duplicate_edges(distinct_sketches, texts, config))
    )
    component_id = F.coalesce("component", "doc_id")
    is_canonical = component_id.eqNullSafe(F.col("doc_id"))
    return sketches.join(components, "doc_id", "left").select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        is_canonical.alias("kept"),
    )


def remove_near_duplicates(
    documents: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Deduplicate ``documents``, keeping the rows with the lowest id in each component and all their columns.

    Rows with the same id and text are reduced to one. Different texts with the same id are kept or dropped together.
    Rows with a null id are always kept, and null or empty texts never match another document. Only rows with
    duplicate ids are grouped by text.
    """
    id_counts = (
        find_near_duplicate_groups(documents, config).groupBy("doc_id", "kept").count()
    )
    flagged_ids = stored(
        id_counts.filter("doc_id IS NOT NULL AND (NOT kept OR count > 1)").drop(
            "count"
        ),
        "flagged",
    )
    maybe_broadcast = F.broadcast if can_broadcast(flagged_ids) else lambda df: df
    unique_rows = documents.join(
        maybe_broadcast(flagged_ids.select("doc_id")), "doc_id", "left_anti"
    )
    duplicate_id_rows = documents.join(
        maybe_broadcast(flagged_ids.filter("kept").select("doc_id")),
        "doc_id",
        "left_semi",
    )
    return unique_rows.union(duplicate_id_rows.dropDuplicates(["doc_id", "text"])).to(
        documents.schema
    )


def _compute_sketches(
    batches: Iterator[pa.RecordBatch], config: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    for batch in buffers.split_batches_by_size(batches, "text", BYTES_PER_BATCH):
        sets = set_sketch.build_shingle_sets(batch["text"], config.shingle_words)
        band_keys = set_sketch.compute_band_keys(
            set_sketch.sketch(sets, config.registers), config.bands
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_shingles": sets.sizes,
                "fingerprint": list(
                    map(
                        xxhash.xxh3_128_digest,
                        np.split(sets.members, np.cumsum(sets.sizes[:-1])),
                    )
                ),
                "buckets": to_lists(
                    np.full(len(batch), config.bands), pa.array(band_keys.ravel())
                ),
            }
        )


def _find_document_components(edges: DataFrame) -> DataFrame:
    return connected_components(edges).withColumnRenamed("node", "doc_id")


def _find_near_duplicate_edges(
    sketches: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return enough verified edges to connect, directly or transitively, every similar pair that shares a bucket."""
    weight = (F.col("n_shingles") + config.registers).alias("weight")
    entries = sketches.select("doc_id", weight, F.explode("buckets").alias("bucket"))
    bucket_stats = entries.groupBy("bucket").agg(
        F.min("doc_id").alias("anchor"), F.count("*").alias("size")
    )
    members = stored(
        skew_join_summary(
            entries,
            stored(bucket_stats.filter("size > 1"), "buckets"),
            ["bucket"],
            "size",
        ),
        "members",
    )

    primary_anchor = F.max(F.struct("size", "anchor"))["anchor"].alias("anchor")
    anchors = F.collect_set("anchor").alias("anchors")
    candidates = stored(
        members.groupBy("doc_id").agg(
            primary_anchor, anchors, F.max("weight").alias("weight")
        ),
        "suspects",
    )

    def fetch_texts() -> DataFrame:
        ids = candidates.select("doc_id")
        return stored(
            prefilter(texts, ids).join(ids, "doc_id", "left_semi").distinct(),
            "suspect-texts",
        )

    def partition_candidates() -> DataFrame:
        # Co-locate documents connected through shared buckets (a "family"), as far as the block size allows.
        bucket_components = _find_document_components(
            candidates.select(
                F.col("doc_id").alias("node"), F.explode("anchors").alias("other")
            )
        )
        clustered_candidates = candidates.join(
            bucket_components.withColumnRenamed("component", "family"), "doc_id"
        )
        return _assign_blocks(
            clustered_candidates.withColumn("giant", F.lit(None).cast("long")), config
        )

    texts, doc_blocks = run_concurrently(
        texts.sparkSession, fetch_texts, partition_candidates
    )
    tile_assignments = doc_blocks.select(
        F.explode(F.array("doc_id", "anchor")).alias("doc_id"),
        "block",
        F.col("block").alias("with"),
    )
    edges = _compare_blocks(tile_assignments, texts, config)

    assignments = doc_blocks.join(
        _find_document_components(edges), "doc_id", "left"
    ).withColumn("component", F.coalesce("component", "doc_id"))
    assignments = stored(assignments, "placed")
    unresolved = stored(
        _filter_unresolved_buckets(members.select("doc_id", "bucket"), assignments),
        "unsettled",
    )
    if unresolved.isEmpty():
        return edges
    return edges.unionByName(
        _compare_blocks(
            _assign_remaining_tiles(unresolved, assignments, config), texts, config
        )
    )


def _assign_blocks(documents: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Assign each document a ``block``, co-locating related documents. No block mixes values of ``giant``."""
    sort_keys = ["giant", "family", "anchor", "doc_id"]
    partitioned = (
        documents.select(*sort_keys, "weight")
        .repartitionByRange(*sort_keys)
        .withColumn("range", F.spark_partition_id())
    )
    cumulative_weight = F.sum("weight").over(
        Window.partitionBy("range").orderBy(sort_keys)
    )
    partitioned = stored(partitioned.withColumn("load", cumulative_weight), "ranges")
    # One offset per partition carries the running total across boundaries, so blocks fill even with small partitions.
    totals = partitioned.groupBy("range").agg(F.sum("weight").alias("total"))
    offsets = totals.select(
        "range",
        (F.sum("total").over(Window.orderBy("range")) - F.col("total")).alias("start"),
    )
    block = F.xxhash64(
        "giant", F.floor((F.col("start") + F.col("load")) / config.block_weight)
    )
    return partitioned.join(F.broadcast(stored(offsets, "starts")), "range").select(
        *sort_keys, "weight", block.alias("block")
    )


def _filter_unresolved_buckets(members: DataFrame, assignments: DataFrame) -> DataFrame:
    """Return the members of buckets that may contain a pair that has been neither connected nor compared."""
    is_unresolved = (F.min("block") != F.max("block")) & (
        F.min("component") != F.max("component")
    )
    buckets = (
        members.join(assignments, "doc_id")
        .groupBy("bucket")
        .agg(F.count("*").alias("size"), is_unresolved.alias("open"))
    )
    return skew_join_summary(
        members, stored(buckets.filter("open"), "open"), ["bucket"], "size"
    ).select(members.columns)


def _assign_remaining_tiles(
    members: DataFrame, assignments: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return each document's new block and every block ``with`` which it shares a bucket but not a giant component."""
    documents = assignments.join(
        members.select("doc_id").distinct(), "doc_id", "left_semi"
    )
    component_weights = stored(
        documents.groupBy("component").agg(F.sum("weight").alias("load")), "loads"
    )
    giant_id = F.when(F.col("load") > config.block_weight, F.col("component"))
    doc_blocks = _assign_blocks(
        skew_join_summary(
            documents, component_weights, ["component"], "load"
        ).withColumn("giant", giant_id),
        config,
    )

    members = members.join(doc_blocks.select("doc_id", "giant", "block"), "doc_id")
    block_groups = members.groupBy("bucket", "giant").agg(
        F.collect_set("block").alias("blocks"), F.count("*").alias("size")
    )
    buckets = block_groups.groupBy("bucket").agg(
        F.collect_list(F.struct("giant", "blocks")).alias("parties"),
        F.sum("size").alias("size"),
    )
    candidate_groups = F.filter(
        "parties",
        lambda group: F.coalesce(group["giant"] != F.col("giant"), F.lit(True)),
    )
    comparisons = skew_join_summary(
        members, stored(buckets, "parties"), ["bucket"], "size"
    )
    comparisons = comparisons.groupBy("doc_id", "block").agg(
        F.collect_set(F.flatten(candidate_groups["blocks"])).alias("lists")
    )
    return comparisons.select(
        "doc_id", "block", F.explode(F.array_distinct(F.flatten("lists"))).alias("with")
    )


def _compare_blocks(
    tile_assignments: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Compare the documents in each tile, an unordered (``block``, ``with``) pair, and return the verified edges."""
    tiles = (
        tile_assignments.distinct()
        .join(texts, "doc_id")
        .withColumn("tile", F.sort_array(F.array("block", "with")))
    )
    edges = tiles.groupBy("tile").applyInArrow(
        lambda tile: _find_spanning_edges(tile, config), "node long, other long"
    )
    return stored(edges, "links")


def _find_spanning_edges(tile: pa.Table, config: SimilarityConfig) -> pa.Table:
    sets = set_sketch.build_shingle_sets(column(tile, "text"), config.shingle_words)
    registers = set_sketch.sketch(sets, config.registers)
    band_keys = set_sketch.compute_band_keys(registers, config.bands).T.copy()
    verifier = _ExactSimilarity(sets, Fraction(str(config.threshold)))
    blocks = tile["block"].to_numpy()
    target_blocks = tile["with"].to_numpy()
    roots = np.arange(tile.num_rows)
    for doc in np.flatnonzero(sets.sizes):
        shares_band = (band_keys[:, :doc] == band_keys[:, [doc]]).any(axis=0)
        candidates = np.flatnonzero(shares_band & (blocks[:doc] == target_blocks[doc]))
        if not len(candidates):
            continue
        estimate, log_odds = set_sketch.estimate_similarity(
            registers[doc],
            sets.sizes[doc],
            registers[candidates],
            sets.sizes[candidates],
            config.threshold,
        )
        is_plausible = (estimate >= config.threshold) | (
            log_odds <= set_sketch.MAX_LOG_ODDS
        )
        candidates = candidates[is_plausible][np.argsort(-estimate[is_plausible])]
        batch_size = INITIAL_CANDIDATES
        while len(candidates):
            for matched_doc in verifier.similar(doc, candidates[:batch_size]):
                roots[roots == roots[matched_doc]] = roots[doc]
            candidates = candidates[batch_size:][
                roots[candidates[batch_size:]] != roots[doc]
            ]
            batch_size = batch_size * INITIAL_CANDIDATES
    ids = tile["doc_id"].to_numpy()
    return pa.table({"node": ids, "other": ids[roots]}).filter(ids != ids[roots])


class _ExactSimilarity:
    """Computes exact Jaccard similarity on the full shingle sets."""

    def __init__(self, sets: set_sketch.ShingleSets, threshold: Fraction):
        shingle_ids = pa.array(sets.members).dictionary_encode().indices.to_numpy()
        self.members = np.split(shingle_ids.astype(np.intp), np.cumsum(sets.sizes[:-1]))
        self.sizes = sets.sizes
        self.threshold = threshold
        self.marks = np.zeros(len(shingle_ids), bool)

    def similar(self, doc: int, candidates: np.ndarray) -> np.ndarray:
        """Return the ``candidates`` whose similarity to ``doc`` meets the threshold."""
        self.marks[self.members[doc]] = True
        intersection = np.array(
            [
                np.count_nonzero(self.marks[self.members[candidate]])
                for candidate in candidates.tolist()
            ]
        )
        self.marks[self.members[doc]] = False
        union = self.sizes[doc] + self.sizes[candidates] - intersection
        return candidates[
            intersection * self.threshold.denominator
            >= union * self.threshold.numerator
        ]
