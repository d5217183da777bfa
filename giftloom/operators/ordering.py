"""Assign consecutive row indices without moving all rows to a single partition."""

from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from giftloom.runtime import collect_if_small, materialize

# monotonically_increasing_id stores a row's offset within its partition in the lower 33 bits.
PARTITION_OFFSET_MASK = 2**33 - 1


class IndexedRows(NamedTuple):
    """Rows indexed from 0 to ``size - 1``."""

    rows: DataFrame
    size: int


def add_row_index(
    df: DataFrame, index_col: str, *order_by: str | Column
) -> IndexedRows:
    """Add a 0-based row index sorted by ``order_by``, which must not produce ties.

    Rows are globally sorted and checkpointed, so their indices remain stable after an executor failure.
    """
    return add_index_in_stored_order(materialize(df.orderBy(*order_by)), index_col)


def add_index_in_stored_order(df: DataFrame, index_col: str) -> IndexedRows:
    """Index rows in their current order. ``df`` must be a checkpoint or a row-wise transformation of one."""
    partition_sizes = dict(df.groupBy(F.spark_partition_id()).count().collect())
    offsets = [
        0,
        *accumulate(
            partition_sizes.get(partition, 0)
            for partition in range(max(partition_sizes, default=0) + 1)
        ),
    ]
    partition_start = F.get(
        F.expr(f"array({', '.join(f'{offset}L' for offset in offsets)})"),
        F.spark_partition_id(),
    )
    row_offset = F.monotonically_increasing_id().bitwiseAND(PARTITION_OFFSET_MASK)
    return IndexedRows(
        df.withColumn(index_col, partition_start + row_offset), offsets[-1]
    )


def index_distinct_values(
    df: DataFrame, value_col: str, index_col: str, max_driver_rows: int = 20_000
) -> IndexedRows:
    """Index the distinct values of ``value_col`` in ascending order.

    Low-cardinality columns, such as catalogue items or classes, are indexed on the driver.
    """
    distinct_values = df.select(value_col).distinct()
    local_table = collect_if_small(distinct_values, max_driver_rows)
    if local_table is None:
        return add_row_index(distinct_values, index_col, value_col)
    indexed_table = local_table.sort_by(value_col).append_column(
        index_col, pa.array(range(local_table.num_rows), pa.int64())
    )
    return IndexedRows(
        df.sparkSession.createDataFrame(indexed_table), local_table.num_rows
    )
