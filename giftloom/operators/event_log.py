"""Per-partition control totals and data quality metrics for the event log."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from giftloom.functions.times import days_between
from giftloom.sources.schemas import EVENT_PARTITIONS


def partition_totals(events: DataFrame) -> DataFrame:
    """Compute per-partition control totals for reconciling a loaded table with its source."""
    return events.groupBy(*EVENT_PARTITIONS).agg(
        F.count("*").alias("row_count"),
        F.count_distinct("account_id").alias("accounts"),
        F.sum(F.zeroifnull(F.length("item_gain"))).alias("gain_chars"),
        F.sum(F.zeroifnull("diamond_consume_amount")).alias("amount_sum"),
        F.max("event_time").alias("last_time"),
    )


def partition_quality(events: DataFrame) -> DataFrame:
    """Count null account IDs, duplicates, late and early rows, and the most active account's rows per partition.

    Counts are aggregated by distinct row, then by account, then by partition. Each level is partially aggregated
    before its shuffle, so neither a hot account nor a heavily duplicated row causes task skew.
    """
    delay_days = days_between("event_time", "part_date")
    row_count = F.col("rows")
    is_null_account = F.isnull("account_id")
    return (
        events.groupBy(events.columns)
        .agg(F.count("*").alias("rows"))
        .groupBy(*EVENT_PARTITIONS, "account_id")
        .agg(
            F.sum(row_count).alias("rows"),
            F.sum(row_count - 1).alias("repeats"),
            F.sum(F.when(delay_days > 0, row_count).otherwise(0)).alias("late_rows"),
            F.sum(F.when(delay_days < 0, row_count).otherwise(0)).alias("early_rows"),
            F.max(F.greatest(delay_days, F.lit(0))).alias("max_delay_days"),
        )
        .groupBy(*EVENT_PARTITIONS)
        .agg(
            F.sum(row_count).alias("row_count"),
            F.sum(F.when(is_null_account, row_count).otherwise(0)).alias(
                "null_accounts"
            ),
            F.sum("repeats").alias("repeats"),
            F.sum("late_rows").alias("late_rows"),
            F.sum("early_rows").alias("early_rows"),
            F.max("max_delay_days").alias("max_delay_days"),
            F.max(F.when(is_null_account, 0).otherwise(row_count)).alias(
                "top_account_rows"
            ),
        )
    )
