"""Sketches and Bloom filters for approximate queries over the full event log."""

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from giftloom.functions.draws import draw, random_int
from giftloom.operators.audience import get_login_times
from giftloom.runtime import get_max_broadcast_keys, materialize

# A theta sketch of 2^14 hashes takes 128 KiB and has a standard error of 0.8%.
SKETCH_BITS = 14

# Allocating 24 bits per key and setting 8 bits within one word gives a false positive rate of about 0.1%.
BLOOM_BITS_PER_KEY = 24
BLOOM_NUM_HASHES = 8


def build_daily_sketches(events: DataFrame) -> DataFrame:
    """Return each day's login count and a theta sketch of the accounts that logged in."""
    return (
        get_login_times(events)
        .groupBy(F.to_date("event_time").alias("login_date"))
        .agg(
            F.count("*").alias("logins"),
            F.theta_sketch_agg("account_id", SKETCH_BITS).alias("sketch"),
        )
    )


def estimate_distinct_accounts(sketch: Column) -> Column:
    """Return an aggregate expression that estimates the distinct accounts across any set of daily sketches."""
    return F.theta_sketch_estimate(F.theta_union_agg(sketch, SKETCH_BITS))


def estimate_rolling_active_accounts(
    sketches: DataFrame, window_days: Sequence[int] = (1, 7, 30)
) -> DataFrame:
    """For each day with logins, estimate the active accounts in each rolling window ending on that day."""
    age = F.col("age")
    return (
        sketches.withColumn(
            "age", F.explode(F.sequence(F.lit(0), F.lit(max(window_days) - 1)))
        )
        .groupBy(F.date_add("login_date", age).alias("login_date"))
        .agg(
            F.sum(F.when(age == 0, F.col("logins"))).alias("logins"),
            *[
                estimate_distinct_accounts(F.when(age < days, F.col("sketch"))).alias(
                    f"active_{days}d"
                )
                for days in window_days
            ],
        )
        .filter(F.col("logins").isNotNull())
    )


def build_bloom_filter(accounts: DataFrame, max_words: float = math.inf) -> DataFrame:
    """Build a blocked Bloom filter of distinct accounts, sized by their count, as a table of 64-bit words.

    All bits for an account fall in one word, so building the filter is an aggregation and a lookup is a join. Spark
    broadcasts the table while it is small and shuffles it otherwise.
    """
    accounts = materialize(accounts.select("account_id"))
    word_count = max(
        1, min(max_words, math.ceil(accounts.count() * BLOOM_BITS_PER_KEY / 64))
    )
    words = accounts.groupBy(_bloom_word_index(word_count)).agg(
        F.bit_or(_bloom_bitmask()).alias("bits")
    )
    return words.withColumn("word_count", F.lit(word_count).cast("bigint"))


def with_bloom_membership(
    accounts: DataFrame, bloom_filter: DataFrame, output_col: str
) -> DataFrame:
    """Flag membership in a filter from ``build_bloom_filter``, with rare false positives and no false negatives."""
    first_word = bloom_filter.first()
    bitmask = _bloom_bitmask()
    might_contain = F.col("bits").bitwiseAND(bitmask).eqNullSafe(bitmask)
    indexed = accounts.select(
        "*", _bloom_word_index(first_word.word_count if first_word else 1)
    )
    return indexed.join(bloom_filter, "word_no", "left").select(
        *accounts.columns, might_contain.alias(output_col)
    )


def bloom_prefilter(df: DataFrame, accounts: DataFrame) -> DataFrame:
    """Filter ``df`` to the rows for ``accounts``, plus a few false positives, without shuffling it.

    The Bloom filter is capped at the broadcast limit. Beyond that, more accounts only raise the false positive rate.
    """
    bloom_filter = materialize(
        build_bloom_filter(accounts, get_max_broadcast_keys(df.sparkSession))
    )
    return (
        with_bloom_membership(df, F.broadcast(bloom_filter), "passes")
        .filter("passes")
        .drop("passes")
    )


def _bloom_word_index(word_count: int) -> Column:
    return random_int(word_count, "filter word", 0, "account_id").alias("word_no")


def _bloom_bitmask() -> Column:
    digest = draw("filter bits", 0, "account_id")
    one = F.lit(1).cast("bigint")
    bit_positions = [
        F.shiftright(digest, 6 * probe).bitwiseAND(63).cast("int")
        for probe in range(BLOOM_NUM_HASHES)
    ]
    return reduce(
        lambda mask, bit: mask.bitwiseOR(bit),
        [F.call_function("shiftleft", one, p) for p in bit_positions],
    )


def find_frequent_items(
    purchases: DataFrame,
    catalogue: DataFrame,
    min_share: float = 0.004,
    error: float = 0.001,
) -> DataFrame:
    """Find every item that makes up at least ``min_share`` of the purchase entries, using bounded memory.

    Each task keeps one frequent-items sketch, whose counts are off by less than ``error`` times the entry count.
    Items with a share as low as ``min_share - 2 * error`` may therefore also be returned.
    """
    threshold = min_share - error
    if threshold <= 0:
        raise ValueError("the error must be smaller than the share looked for")
    sketch_size = math.ceil(8 / error)
    top_k = F.call_function(
        "approx_top_k", F.col("item"), F.lit(sketch_size), F.lit(sketch_size)
    )
    return (
        purchases.agg(top_k.alias("top"), F.count("*").alias("entries"))
        .select("entries", F.inline("top"))
        .filter(F.col("count") >= F.col("entries") * threshold)
        .join(catalogue, "item", "left")
        .select(
            "item",
            F.col("count").alias("estimate"),
            F.col("fine_class").isNotNull().alias("listed"),
        )
    )
