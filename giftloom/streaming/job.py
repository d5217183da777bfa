"""Base class and shared helpers for streaming jobs."""

import math
from abc import ABC, abstractmethod
from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from giftloom.runtime import STATE_SETTINGS, cached, changed_settings
from giftloom.sources.folders import Folder

STATE_PARTITIONS = "spark.giftloom.statePartitions"
SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
LOCAL_STATE_PARTITIONS = 8
DISTINCT_ROWS_PER_TASK = 400_000

CommitCallback = Callable[[DataFrame, str], object]


class StreamJob(ABC):
    """A streaming job that maintains a table in ``folder`` and resumes from a checkpoint in the same folder.

    None of the jobs sets a watermark: device events can arrive days late and must still be counted.
    """

    # Names of the input tables whose streams are passed to ``writer``, in argument order.
    feeds: tuple[str, ...] = ("game_events",)

    def __init__(self, folder: Folder):
        self.folder = folder

    @abstractmethod
    def writer(self, *feeds: DataFrame) -> DataStreamWriter:
        """Build the job's streaming plan and configure its sink."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the stored result as of the last completed micro-batch."""

    def start(self, *feeds: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query with ``every`` as its trigger interval. If omitted, process all available data and stop.

        The first start permanently fixes the state partition count (see ``get_state_partitions``). State is kept in
        RocksDB, unless the session configures another state store.
        """
        writer = self.writer(*feeds).option(
            "checkpointLocation", (self.folder / "checkpoint").path
        )
        writer = (
            writer.trigger(processingTime=every)
            if every
            else writer.trigger(availableNow=True)
        )
        spark = self.folder.spark
        state_store_conf = {
            key: spark.conf.get(key, value) for key, value in STATE_SETTINGS.items()
        }
        with changed_settings(
            spark, state_store_conf | {SHUFFLE_PARTITIONS: get_state_partitions(spark)}
        ):
            return writer.start()

    def catch_up(self, *feeds: DataFrame) -> DataFrame:
        """Process all data that has arrived since the last run and return the result."""
        self.start(*feeds).awaitTermination()
        return self.read()


def get_state_partitions(spark: SparkSession) -> int:
    """Return the configured state or shuffle partition count, or a default; never the current core count."""
    is_local = spark.sparkContext.master.startswith("local")
    default_partitions = (
        LOCAL_STATE_PARTITIONS if is_local else spark.conf.get(SHUFFLE_PARTITIONS)
    )
    return int(
        spark.conf.get(STATE_PARTITIONS, None)
        or spark.conf.get(SHUFFLE_PARTITIONS, None)
        or default_partitions
    )


def commit_each_batch(rows: DataFrame, commit: CommitCallback) -> DataStreamWriter:
    """Build a writer that passes each micro-batch's new or updated rows to ``commit``, tagged with the batch ID.

    A batch replayed after a restart has the same tag, which lets the stored tables commit it idempotently.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            commit(batch, f"batch-{batch_id}")

    return rows.writeStream.outputMode("update").foreachBatch(process_batch)


def commit_each_update(
    aggregate: DataFrame, commit: CommitCallback
) -> DataStreamWriter:
    """Build a ``commit_each_batch`` writer for a streaming aggregation."""

    def materialize_and_commit(changes: DataFrame, tag: str) -> None:
        # Force a full read: Spark saves state only for the partitions that are read, and a commit may skip some or all.
        changes.write.format("noop").mode("append").save()
        commit(changes, tag)

    return commit_each_batch(aggregate, materialize_and_commit)


def collect_distinct_dates(batch: DataFrame, column: str) -> list[date]:
    """Collect the distinct dates in ``column`` to the driver. Dates have low cardinality, so the result is small."""
    return [day for (day,) in batch.select(column).distinct().collect()]


def flag_new_rows(incoming: DataFrame, existing: DataFrame) -> DataFrame:
    """Return the distinct rows of both inputs, with ``is_new`` true for those not in ``existing``.

    Nearly all rows are distinct, so each task holds its entire input in memory. The row count therefore determines
    the number of tasks, and rows are aggregated only after the shuffle.
    """
    df = incoming.withColumn("is_new", F.lit(True)).unionByName(
        existing.withColumn("is_new", F.lit(False))
    )
    num_tasks = max(
        df.sparkSession.sparkContext.defaultParallelism,
        math.ceil(df.count() / DISTINCT_ROWS_PER_TASK),
    )
    return (
        df.repartition(num_tasks, *existing.columns)
        .groupBy(existing.columns)
        .agg(F.bool_and("is_new").alias("is_new"))
    )
