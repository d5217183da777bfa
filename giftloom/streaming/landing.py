"""Streaming jobs that ingest raw events into partitioned tables."""

from functools import reduce
from operator import or_

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from giftloom.functions.times import epoch_minutes
from giftloom.runtime import prefilter, run_concurrently
from giftloom.sources.folders import Folder
from giftloom.sources.schemas import EVENT_PARTITIONS, GAME_EVENTS
from giftloom.sources.stored import AppendTable
from giftloom.streaming.job import (
    StreamJob,
    collect_distinct_dates,
    commit_each_batch,
    flag_new_rows,
)

# Parquet predicate pushdown does not support timestamp_ntz, so landed events also store the time as epoch minutes.
LANDED_EVENTS_SCHEMA = f"{GAME_EVENTS}, event_minute bigint"

# Maximum number of ranges used to cover a batch's event minutes. A scan checks them against each row group.
MAX_TIME_RANGES = 32


class ExportLoader(StreamJob):
    """Ingests the lines of ``stream_exports`` unchanged. Each file is loaded exactly once across job runs."""

    def __init__(self, folder: Folder):
        super().__init__(folder)
        self.events = AppendTable(folder / "events", GAME_EVENTS, EVENT_PARTITIONS)
        self.bad_lines = AppendTable(
            folder / "bad_lines", "source_file string, bad_line string"
        )

    def writer(self, lines: DataFrame) -> DataStreamWriter:
        return commit_each_batch(lines, self._commit)

    def _commit(self, lines: DataFrame, tag: str) -> None:
        self.bad_lines.append(lines.filter(F.col("bad_line").isNotNull()), tag)
        self.events.append(lines.filter(F.col("bad_line").isNull()), tag)

    def read(self) -> DataFrame:
        return self.events.read()


class EventLanding(StreamJob):
    """Deduplicates and ingests events, routing guest events to a separate table.

    Duplicates have the same ``part_date`` and event time. Files are sorted by time, so a micro-batch scans only the
    matching time ranges of the affected date partitions. Events are deduplicated against the output tables, because
    a state store would have to hold a second copy of the entire event log.
    """

    def __init__(self, folder: Folder):
        super().__init__(folder)
        self.landed = AppendTable(
            folder / "landed",
            LANDED_EVENTS_SCHEMA,
            EVENT_PARTITIONS,
            sort_by=["event_minute"],
        )
        self.guests = AppendTable(
            folder / "guests",
            LANDED_EVENTS_SCHEMA,
            ["part_date"],
            sort_by=["event_minute"],
        )

    def writer(self, events: DataFrame) -> DataStreamWriter:
        return commit_each_batch(
            events.withColumn("event_minute", epoch_minutes("event_time")), self._commit
        )

    def _commit(self, events: DataFrame, tag: str) -> None:
        def append_new_events(table: AppendTable, incoming: DataFrame) -> None:
            existing = prefilter(
                table.read(days).filter(in_range), incoming.select("event_time")
            )
            table.append(flag_new_rows(incoming, existing).filter("is_new"), tag)

        days = collect_distinct_dates(events, "part_date")
        in_range = build_minute_range_filter(events)
        is_guest = F.col("account_id").isNull()
        run_concurrently(
            self.folder.spark,
            lambda: append_new_events(self.landed, events.filter(~is_guest)),
            lambda: append_new_events(self.guests, events.filter(is_guest)),
        )

    def read(self) -> DataFrame:
        """Return the landed and guest event counts and the latest event time for each partition."""
        return (
            self.landed.read()
            .union(self.guests.read())
            .groupBy(*EVENT_PARTITIONS)
            .agg(
                F.count("account_id").alias("landed"),
                F.count_if(F.isnull("account_id")).alias("guests"),
                F.max("event_time").alias("last_time"),
            )
        )


def build_minute_range_filter(events: DataFrame) -> Column:
    """Build a predicate covering all ``events`` with a few ``event_minute`` ranges, split at the largest gaps."""
    minutes = np.sort(events.select("event_minute").distinct().toArrow()[0])
    splits = np.sort(np.argsort(-np.diff(minutes))[: MAX_TIME_RANGES - 1]) + 1
    ranges = [
        F.col("event_minute").between(int(chunk[0]), int(chunk[-1]))
        for chunk in np.split(minutes, splits)
        if len(chunk)
    ]
    return reduce(or_, ranges, F.isnull("event_minute"))
