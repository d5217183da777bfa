"""As-of joins: find the same account's nearest event before or after a query time.

The data is skewed: one account may hold a third of the log, so events are never sorted or joined by account alone.
They are first aggregated to the earliest and latest event of each minute, which limits an account to one row per
minute and resolves nearly every query. Individual events are only scanned for a query that falls between the events
of its own minute.
"""

import operator
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from giftloom.functions.times import epoch_minutes
from giftloom.runtime import materialize, prefilter

ACCOUNT_MINUTE_KEYS = ["account_id", "minute"]


class _AsOfDirection(NamedTuple):
    is_beyond: Callable[[Column, Column], Column]
    nearest: Callable[[str], Column]
    farthest: Callable[[str], Column]
    farthest_first: Callable[[str], Column]

    def beyond(self, partition_cols: list[str], time_col: str) -> WindowSpec:
        """Return a window over the partition's rows strictly past the current row in the search direction."""
        window = Window.partitionBy(partition_cols).orderBy(
            self.farthest_first(time_col)
        )
        return window.rowsBetween(Window.unboundedPreceding, -1)


def asof_join_forward(
    queries: DataFrame, events: DataFrame, output_col: str
) -> DataFrame:
    """Return each distinct query with the account's earliest strictly later event time, or null, as ``output_col``.

    Both inputs have two columns: ``account_id`` and a timestamp.
    """
    return _asof_join(
        queries, events, _AsOfDirection(operator.gt, F.min, F.max, F.desc)
    ).toDF(*queries.columns, output_col)


def asof_join_backward(
    queries: DataFrame, events: DataFrame, output_col: str
) -> DataFrame:
    """Like ``asof_join_forward``, but match the latest event strictly before each query time."""
    return _asof_join(
        queries, events, _AsOfDirection(operator.lt, F.max, F.min, F.asc)
    ).toDF(*queries.columns, output_col)


def _asof_join(
    queries: DataFrame, events: DataFrame, direction: _AsOfDirection
) -> DataFrame:
    queries = queries.toDF("account_id", "time").withColumn(
        "minute", epoch_minutes("time")
    )
    events = events.toDF("account_id", "mark").withColumn(
        "minute", epoch_minutes("mark")
    )
    minute_buckets = (
        events.unionByName(queries, allowMissingColumns=True)
        .groupBy(ACCOUNT_MINUTE_KEYS)
        .agg(
            direction.nearest("mark").alias("near"),
            direction.farthest("mark").alias("far"),
            F.count("time").alias("moments"),
        )
        .withColumn(
            "elsewhere",
            direction.nearest("near").over(direction.beyond(["account_id"], "minute")),
        )
        .filter(F.col("moments") > 0)
    )
    time = F.col("time")
    near = F.col("near")
    far = F.col("far")
    joined = materialize(queries.distinct().join(minute_buckets, ACCOUNT_MINUTE_KEYS))
    is_between = F.coalesce(
        direction.is_beyond(far, time) & ~direction.is_beyond(near, time), F.lit(False)
    )
    matched_time = F.when(direction.is_beyond(near, time), near).otherwise(
        F.col("elsewhere")
    )
    resolved = joined.filter(~is_between).select("account_id", time, matched_time)
    return resolved.union(
        _asof_join_within_minute(
            joined.filter(is_between).select(*ACCOUNT_MINUTE_KEYS, time),
            events,
            direction,
        )
    )


def _asof_join_within_minute(
    queries: DataFrame, events: DataFrame, direction: _AsOfDirection
) -> DataFrame:
    return (
        prefilter(events, queries.select(ACCOUNT_MINUTE_KEYS))
        .withColumn("time", F.col("mark"))
        .unionByName(
            queries.withColumn("is_moment", F.lit(True)), allowMissingColumns=True
        )
        .groupBy(*ACCOUNT_MINUTE_KEYS, "time")
        .agg(F.max("is_moment").alias("is_moment"), F.max("mark").alias("mark"))
        .withColumn(
            "found",
            direction.nearest("mark").over(
                direction.beyond(ACCOUNT_MINUTE_KEYS, "time")
            ),
        )
        .filter("is_moment")
        .select("account_id", "time", "found")
    )
