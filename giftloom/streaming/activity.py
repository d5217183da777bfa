"""Exact active player counts over 24-hour sliding windows that end on each hour."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from giftloom.functions.times import hours_interval, week_start
from giftloom.operators.audience import get_login_times
from giftloom.runtime import cached, prefilter
from giftloom.sources.folders import Folder
from giftloom.sources.stored import AppendTable, UpsertTable
from giftloom.streaming.job import (
    StreamJob,
    collect_distinct_dates,
    commit_each_batch,
    flag_new_rows,
)

LOGINS_SCHEMA = "account_id bigint, event_time timestamp_ntz, day date, week date"
WINDOWS_SCHEMA = "window_end timestamp_ntz, active bigint, logins bigint"
FULL_DAY_MASK = 2**24 - 1


def compute_window_deltas(logins: DataFrame) -> DataFrame:
    """Compute the active account and login count deltas per ``window_end`` from distinct logins flagged ``is_new``.

    To avoid exploding each login into one row per window, its windows are encoded as two 24-bit masks, one for the
    same day and one for the next. Counts are aggregated by mask first and only then exploded into hours.
    """
    event_time = F.col("event_time")
    day = F.col("day")
    window_mask = F.col("reach")
    is_new = F.col("is_new")
    hour_bit = F.pow(2, F.hour(event_time)).cast("int")
    elapsed_mask = 2 * hour_bit - 1
    is_on_hour = event_time == day.cast("timestamp_ntz") + hours_interval(
        F.hour(event_time)
    )
    same_day = F.struct(
        day,
        (
            FULL_DAY_MASK - elapsed_mask + F.when(is_on_hour, hour_bit).otherwise(0)
        ).alias("reach"),
    )
    next_day = F.struct(F.date_add(day, 1).alias("day"), elapsed_mask.alias("reach"))
    login_masks = logins.select(
        "account_id", is_new, F.inline(F.array(same_day, next_day))
    )

    newly_active_mask = F.bit_or(window_mask) - F.zeroifnull(
        F.bit_or(F.when(~is_new, window_mask))
    )
    account_masks = login_masks.groupBy("account_id", day).agg(
        newly_active_mask.alias("reach")
    )
    sum_exprs = [F.sum(name).alias(name) for name in ("active", "logins")]
    return (
        account_masks.select(
            day, window_mask, F.lit(1).alias("active"), F.lit(0).alias("logins")
        )
        .union(login_masks.filter(is_new).select(day, window_mask, F.lit(0), F.lit(1)))
        .groupBy(day, window_mask)
        .agg(*sum_exprs)
        .withColumn("hour", F.explode(F.sequence(F.lit(0), F.lit(23))))
        .filter(F.getbit(window_mask, "hour") == 1)
        .groupBy(
            (day.cast("timestamp_ntz") + hours_interval(F.col("hour"))).alias(
                "window_end"
            )
        )
        .agg(*sum_exprs)
    )


class RollingActiveCounts(StreamJob):
    """Adds each micro-batch's deltas to the stored counts, so that windows are never recomputed.

    New logins are identified by comparing a batch with its accounts' stored logins on the same and adjacent days.
    """

    def __init__(self, folder: Folder):
        super().__init__(folder)
        self.logins = AppendTable(folder / "logins", LOGINS_SCHEMA, ["week"])
        self.windows = UpsertTable(
            folder / "windows",
            WINDOWS_SCHEMA,
            ["window_end"],
            {"active": F.sum, "logins": F.sum},
        )

    def writer(self, events: DataFrame) -> DataStreamWriter:
        logins = get_login_times(events).withColumns(
            {"day": F.to_date("event_time"), "week": week_start("event_time")}
        )
        return commit_each_batch(logins, self._commit)

    def _commit(self, logins: DataFrame, tag: str) -> None:
        days = {
            day + timedelta(days=offset)
            for day in collect_distinct_dates(logins, "day")
            for offset in (-1, 0, 1)
        }
        stored_logins = self.logins.read(
            sorted({day - timedelta(days=day.weekday()) for day in days})
        )
        relevant_logins = prefilter(
            stored_logins.filter(F.col("day").isin(days)), logins.select("account_id")
        )
        with cached(flag_new_rows(logins, relevant_logins)) as flagged_logins:
            # Commit the counts first: once its logins are stored, a replayed batch would have no new rows to count.
            self.windows.upsert(compute_window_deltas(flagged_logins), tag)
            self.logins.append(flagged_logins.filter("is_new"), tag)

    def read(self) -> DataFrame:
        return self.windows.read()
