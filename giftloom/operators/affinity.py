"""Item co-occurrence and similarity based on shared buyers."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from giftloom.functions.draws import random_int
from giftloom.operators.matrix import (
    CELL_KEYS,
    filter_positive_totals,
    count_buyers_per_item,
    build_account_histories,
)
from giftloom.runtime import broadcast_if_small, materialize

# Block dimensions for each matrix multiplication; one block takes 32 MiB.
ACCOUNTS_PER_PIECE = 8192
ITEMS_PER_PIECE = 1024

# Unlisted items per account are not bounded by the catalogue size, so salt the join key to limit skew.
UNLISTED_SALTS = 256


def _count_shared_buyers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, ACCOUNTS_PER_PIECE):
            yield from _gram_matrix(batch["cells"].slice(start, ACCOUNTS_PER_PIECE))


def _gram_matrix(cells: pa.ListArray) -> Iterator[pa.RecordBatch]:
    """Yield the nonzero upper-triangle entries of ``B.T @ B``, where B is these accounts' binary purchase matrix."""
    items = cells.flatten().field("item")
    item_names = items.unique().sort()
    columns = pc.index_in(items, item_names).to_numpy()
    rows = np.repeat(np.arange(len(cells)), cells.value_lengths())

    def build_block(start: int) -> np.ndarray:
        indicators = np.zeros(
            (len(cells), min(ITEMS_PER_PIECE, len(item_names) - start)), np.float32
        )
        in_block = (columns >= start) & (columns < start + ITEMS_PER_PIECE)
        indicators[rows[in_block], columns[in_block] - start] = 1
        return indicators

    for row_start in range(0, len(item_names), ITEMS_PER_PIECE):
        block = build_block(row_start)
        for col_start in range(row_start, len(item_names), ITEMS_PER_PIECE):
            shared = (
                np.triu(block.T @ block)
                if col_start == row_start
                else block.T @ build_block(col_start)
            )
            i, j = np.nonzero(shared)
            counts = [
                item_names.take(row_start + i),
                item_names.take(col_start + j),
                shared[i, j].astype(np.int64),
            ]
            yield pa.record_batch(counts, ["item", "other_item", "shared"])


def count_item_cooccurrences(matrix: DataFrame) -> DataFrame:
    """Count shared buyers for each pair with ``item <= other_item``. Self-pairs hold the item's total buyer count.

    Each block of accounts is processed by matrix multiplication instead of exploding item pairs per account, so a
    player who bought every item costs the same as any other.
    """
    counts = build_account_histories(matrix).mapInArrow(
        _count_shared_buyers, "item string, other_item string, shared bigint"
    )
    return counts.groupBy("item", "other_item").agg(F.sum("shared").alias("shared"))


def find_similar_items(matrix: DataFrame, count: int = 10) -> DataFrame:
    """Return each item's ``count`` most similar items, ranked by the Jaccard similarity of their buyers."""
    pairs = materialize(count_item_cooccurrences(matrix))
    item = F.col("item")
    other_item = F.col("other_item")
    shared = F.col("shared")
    buyer_counts = pairs.filter(item == other_item).select(item, shared)
    symmetric_pairs = F.array(
        F.struct(item, other_item),
        F.struct(other_item.alias("item"), item.alias("other_item")),
    )
    similarity = shared / (F.col("buyers") + F.col("other_buyers") - shared)
    rank_window = Window.partitionBy(item).orderBy(F.desc("similarity"), other_item)
    return (
        pairs.filter(item != other_item)
        .join(buyer_counts.toDF("item", "buyers"), "item")
        .join(buyer_counts.toDF("other_item", "other_buyers"), "other_item")
        .select(F.inline(symmetric_pairs), shared, similarity.alias("similarity"))
        .select(
            item,
            F.row_number().over(rank_window).alias("rank_no"),
            other_item,
            shared,
            "similarity",
        )
        .filter(F.col("rank_no") <= count)
    )


def propose_classes(purchases: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Propose a class for each purchased unlisted item from the listed item with the most similar set of buyers."""
    cells = materialize(
        filter_positive_totals(
            purchases.groupBy(CELL_KEYS).agg(F.sum("cnt").alias("cnt"))
        )
    )
    items = materialize(
        count_buyers_per_item(cells).join(
            catalogue.select("item", "fine_class"), "item", "left"
        )
    )
    unlisted_items = items.filter(F.isnull("fine_class")).select("item", "buyers")
    listed_cells = cells.join(broadcast_if_small(items.dropna()), "item")
    candidate = F.struct(
        F.col("buyers").alias("like_buyers"),
        F.col("item").alias("like_item"),
        "fine_class",
    )
    baskets = listed_cells.groupBy("account_id").agg(
        F.sort_array(F.collect_list(candidate)).alias("basket")
    )

    salt = random_int(UNLISTED_SALTS, "unlisted", 0, "item")
    unlisted_cells = cells.join(broadcast_if_small(unlisted_items), "item").withColumn(
        "salt", salt
    )
    salted_baskets = (
        unlisted_cells.select("account_id", "salt")
        .distinct()
        .join(baskets, "account_id")
    )
    # Most unlisted items have a single buyer. For those, the basket item with the fewest buyers is the most similar.
    candidates = F.when(F.col("buyers") == 1, F.slice("basket", 1, 1)).otherwise(
        F.col("basket")
    )
    similarity = F.col("count") / (
        F.col("buyers") + F.col("like_buyers") - F.col("count")
    )
    best_matches = (
        unlisted_cells.join(salted_baskets, ["account_id", "salt"])
        .select("item", "buyers", F.inline(candidates))
        .groupBy("item", "buyers", "like_item", "like_buyers", "fine_class")
        .count()
        .groupBy("item")
        .agg(
            F.min(
                F.struct((-similarity).alias("key"), "like_item", "fine_class")
            ).alias("best")
        )
    )
    return unlisted_items.join(best_matches, "item", "left").selectExpr(
        "item",
        "buyers",
        "best.like_item",
        "-best.key AS similarity",
        "best.fine_class AS proposed_class",
    )
