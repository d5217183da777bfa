"""Parse, validate and summarize the item entries of free purchase events."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from giftloom.functions.entries import (
    parse_entry_count,
    parse_entry_item,
    split_entries,
)
from giftloom.functions.events import is_free_purchase
from giftloom.functions.times import week_start
from giftloom.operators.ordering import add_row_index
from giftloom.runtime import broadcast_if_small

REJECTION_COLUMNS = ["event_time", "reason", "entry_no", "entry", "cause"]


def _explode_entries(events: DataFrame) -> DataFrame:
    entries = events.filter(is_free_purchase()).select(
        "account_id",
        "event_time",
        "part_date",
        "reason",
        F.posexplode(split_entries(F.col("item_gain"))).alias("place", "entry"),
    )
    return entries.withColumns(
        {"entry_no": F.col("place") + 1, "cnt": parse_entry_count(F.col("entry"))}
    )


def parse_purchases(events: DataFrame) -> DataFrame:
    """Parse free purchases into one row per valid entry, with its ``item`` and ``cnt``."""
    item = parse_entry_item(F.col("reason"), F.col("entry"))
    return (
        _explode_entries(events)
        .filter(
            F.col("account_id").isNotNull()
            & F.col("reason").isNotNull()
            & F.col("cnt").isNotNull()
        )
        .select(
            "account_id",
            "event_time",
            "part_date",
            "entry_no",
            item.alias("item"),
            "cnt",
        )
    )


def validate_entries(events: DataFrame) -> DataFrame:
    """Return every free purchase entry with its ``item``, ``cnt`` and first rejection ``cause`` (null if valid)."""
    cause = (
        F.when(F.col("account_id").isNull(), "null_account")
        .when(F.col("reason").isNull(), "null_reason")
        .when(F.col("cnt").isNull(), "bad_count")
    )
    return _explode_entries(events).withColumns(
        {"item": parse_entry_item(F.col("reason"), F.col("entry")), "cause": cause}
    )


def rejected_purchases(events: DataFrame) -> DataFrame:
    """Return the invalid entries that ``parse_purchases`` drops, each with its first rejection ``cause``."""
    return (
        validate_entries(events)
        .select("account_id", *REJECTION_COLUMNS)
        .filter(F.col("cause").isNotNull())
    )


def rank_items(purchases: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Rank all items found in ``purchases`` or ``catalogue`` by purchase frequency."""
    sales = purchases.groupBy("item").agg(
        F.count("*").alias("entries"),
        F.sum("cnt").alias("units"),
        F.count_distinct("account_id").alias("buyers"),
        F.max("part_date").alias("last_part_date"),
    )
    items = catalogue.select("item", "fine_class").join(sales, "item", "full")
    ranked = add_row_index(
        items.fillna(0, ["entries", "units", "buyers"]),
        "rank_no",
        F.desc("entries"),
        "item",
    )
    return ranked.rows.withColumn("rank_no", F.col("rank_no") + 1)


def listed_share(purchases: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Compute weekly catalogue coverage of entries and buyers. Only catalogue items are visible to the model."""
    catalogue_items = broadcast_if_small(
        catalogue.select("item", F.lit(True).alias("listed"))
    )
    return (
        purchases.join(catalogue_items, "item", "left")
        .groupBy(week_start("part_date").alias("week"), "account_id")
        .agg(F.count("*").alias("entries"), F.count("listed").alias("listed"))
        .groupBy("week")
        .agg(
            F.sum("entries").alias("entries"),
            F.sum("listed").alias("listed_entries"),
            F.count("*").alias("buyers"),
            F.count_if(F.col("listed") > 0).alias("listed_buyers"),
        )
        .withColumn("listed_share", F.col("listed_entries") / F.col("entries"))
    )
