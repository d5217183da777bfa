"""Process all account-item pairs without materializing a cross join."""

import math
import pickle
from collections.abc import Callable, Iterator
from itertools import chain
from typing import NamedTuple

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from giftloom.models.arrays import Rows
from giftloom.runtime import collect_if_small, create_local_df, materialize

MAX_ITEM_BYTES_KEY = "spark.giftloom.maxItemBytes"
DEFAULT_MAX_ITEM_BYTES = 64 * 2**20
BYTES_PER_NAME = 128

# Each tile takes about 30 seconds to process. Square tiles minimize row replication for that amount of work.
ACCOUNTS_PER_TILE = 50_000
ITEMS_PER_TILE = 50_000

Kernel = Callable[[Rows], Iterator[pa.RecordBatch]]


class PairResults(NamedTuple):
    """A kernel's output. If ``tiled``, each account has one partial result per item block."""

    rows: DataFrame
    tiled: bool


def get_max_broadcast_bytes(spark: SparkSession) -> int:
    """Return the size limit, in bytes, for broadcasting item factors."""
    return int(spark.conf.get(MAX_ITEM_BYTES_KEY, str(DEFAULT_MAX_ITEM_BYTES)))


def get_max_broadcast_items(spark: SparkSession, rank: int) -> int:
    """Return the maximum number of items of this rank that fit within the broadcast limit."""
    return max(1, get_max_broadcast_bytes(spark) // (8 * (rank + 2) + BYTES_PER_NAME))


def collect_items_if_broadcastable(items: DataFrame, rank: int) -> pa.Table | None:
    """Collect ``items`` in code point order, or return None if their factors exceed the broadcast limit."""
    rows = collect_if_small(items, get_max_broadcast_items(items.sparkSession, rank))
    return None if rows is None else rows.sort_by("item")


def map_pairs(
    accounts: DataFrame,
    items: DataFrame,
    rank: int,
    make_kernel: Callable[[pa.Table], Kernel],
    schema: str,
) -> PairResults:
    """Build a kernel from items sorted in code point order and apply it to batches of accounts.

    Items within the size limit are broadcast, which avoids shuffling the accounts. Larger item sets are tiled.
    """
    local_items = collect_items_if_broadcastable(items, rank)
    if local_items is None:
        return PairResults(
            map_tiles(accounts, items, rank, make_kernel, schema), tiled=True
        )
    if local_items.num_rows == 0:
        return PairResults(create_local_df(items.sparkSession, [], schema), tiled=False)
    return PairResults(
        map_accounts(accounts, make_kernel(local_items), schema), tiled=False
    )


def map_accounts(
    accounts: DataFrame, kernel: Kernel, schema: str | StructType
) -> DataFrame:
    """Broadcast a kernel and apply it to batches of accounts. The caller must check the kernel's size."""
    broadcast_kernel = accounts.sparkSession.sparkContext.broadcast(
        cloudpickle.dumps(kernel)
    )

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        local_kernel = pickle.loads(broadcast_kernel.value)
        for batch in batches:
            yield from local_kernel(batch)

    return accounts.mapInArrow(process_partition, schema)


def map_tiles(
    accounts: DataFrame,
    items: DataFrame,
    rank: int,
    make_kernel: Callable[[pa.Table], Kernel],
    schema: str,
    by: str | None = None,
) -> DataFrame:
    """Hash-partition items into blocks sized to the broadcast limit, and run a kernel on each with every account block.

    ``by`` is an optional numeric join key with at most a few hundred distinct values. Only matching rows are paired.
    Each account's ``cells`` are filtered to the target item block to avoid replicating long histories to every tile.
    """
    group = F.lit(0) if by is None else F.col(by)
    accounts, items = (
        materialize(df.withColumn("group", group).drop(by or ""))
        for df in (accounts, items)
    )
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def count_blocks(df: DataFrame, block_size: int) -> Column:
        counts = [
            (group_id, math.ceil(count / block_size))
            for group_id, count in df.groupBy("group").count().collect()
        ]
        return F.coalesce(
            F.create_map(*map(F.lit, chain((-1, 1), *counts)))[F.col("group")], F.lit(1)
        )

    def assign_block(key: str | Column, block_count: Column) -> Column:
        return F.pmod(F.hash(key), block_count)

    def explode_blocks(block_count: Column) -> Column:
        return F.explode(F.sequence(F.lit(0), block_count - 1))

    def process_tile(account_rows: pa.Table, item_rows: pa.Table) -> pa.Table:
        batches = (
            make_kernel(item_rows.drop_columns(tile_keys).sort_by("item"))(account_rows)
            if item_rows
            else []
        )
        return pa.Table.from_batches(
            [batch.cast(arrow_schema) for batch in batches], arrow_schema
        )

    account_blocks = count_blocks(accounts, ACCOUNTS_PER_TILE)
    item_blocks = count_blocks(
        items, min(ITEMS_PER_TILE, get_max_broadcast_items(items.sparkSession, rank))
    )
    tile_keys = ["account_block", "item_block", "group"]
    left = accounts.withColumn(
        tile_keys[0], assign_block("account_id", account_blocks)
    ).withColumn(tile_keys[1], explode_blocks(item_blocks))
    if "cells" in left.columns:
        left = left.withColumn(
            "cells",
            F.filter(
                "cells",
                lambda cell: assign_block(cell.item, item_blocks)
                == F.col(tile_keys[1]),
            ),
        )
    right = items.withColumn(tile_keys[0], explode_blocks(account_blocks)).withColumn(
        tile_keys[1], assign_block("item", item_blocks)
    )
    return (
        left.groupBy(tile_keys)
        .cogroup(right.groupBy(tile_keys))
        .applyInArrow(process_tile, schema)
    )
