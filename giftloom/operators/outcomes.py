"""Outcome analysis for delivered offers: claims, conversions, A/B test results and rule violations."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from giftloom import rules
from giftloom.functions.events import is_payment
from giftloom.functions.times import (
    days_between,
    hours_interval,
    timestamp_ntz_literal,
    week_start,
)
from giftloom.operators.audience import (
    is_tenured,
    get_login_times,
    payers,
    get_registrations,
)
from giftloom.operators.purchases import parse_purchases
from giftloom.operators.timeline import asof_join_forward, asof_join_backward
from giftloom.runtime import broadcast_if_small, create_local_df, prefilter

OFFER_KEYS = ["account_id", "report_time"]


def converts(paid_time: Column) -> Column:
    """Check whether a payment or purchase falls in the one-week conversion window after ``report_time``."""
    offer_time = F.col("report_time")
    return (paid_time > offer_time) & (
        paid_time <= offer_time + hours_interval(rules.CONVERSION_HOURS)
    )


def match_offer_claims(offer_log: DataFrame, events: DataFrame) -> DataFrame:
    """Match each offer to the login that claimed it and add the first date on which another offer is allowed."""
    logins = prefilter(
        get_login_times(events), offer_log.select("account_id").distinct()
    )
    return asof_join_forward(
        offer_log.select(OFFER_KEYS), logins, "claim_time"
    ).withColumns(
        {
            "wait_days": days_between("report_time", "claim_time"),
            "free_date": F.date_add(F.to_date("claim_time"), rules.COOLDOWN_DAYS + 1),
        }
    )


def with_conversion_flag(offers: DataFrame, events: DataFrame) -> DataFrame:
    """Add ``converted``: whether the account paid in the week after the offer."""
    payments = events.filter(is_payment()).select("account_id", "event_time")
    is_converted = F.coalesce(converts(F.col("paid_time")), F.lit(False))
    next_payments = asof_join_forward(offers.select(OFFER_KEYS), payments, "paid_time")
    return offers.join(next_payments, OFFER_KEYS).select(
        *offers.columns, is_converted.alias("converted")
    )


def compute_conversion_by_gift(offer_log: DataFrame, events: DataFrame) -> DataFrame:
    """Compute offer counts, conversions and conversion rates per gift pack and score tier."""
    offers = offer_log.select(*OFFER_KEYS, "gifts_id", "pred_proba").distinct()
    return (
        with_conversion_flag(offers, events)
        .withColumn("gift_id", F.explode(F.array_distinct(F.array_compact("gifts_id"))))
        .groupBy("gift_id", F.coalesce("pred_proba", F.lit("unknown")).alias("tier"))
        .agg(F.count("*").alias("offers"), F.count_if("converted").alias("converted"))
        .withColumn("conversion_rate", F.col("converted") / F.col("offers"))
    )


def compute_class_uptake(
    offer_log: DataFrame, events: DataFrame, catalogue: DataFrame, gift_map: DataFrame
) -> DataFrame:
    """Compute each class's uptake rate among offers that included one of its gift packs.

    An offer counts as taken up if the account buys an item in that class for the first time within a week.
    """
    suffixes = F.explode(F.sequence(F.lit(1), F.lit(rules.GIFTS_PER_OFFER))).alias(
        "number"
    )
    labels = catalogue.select("fine_class").distinct().select("fine_class", suffixes)
    gift_classes = labels.join(
        gift_map, F.concat("fine_class", "number") == F.col("label")
    ).select("gifts_id", "fine_class")
    offered_gifts = offer_log.select(
        *OFFER_KEYS, F.explode("gifts_id").alias("gifts_id")
    )
    offered_classes = (
        offered_gifts.join(broadcast_if_small(gift_classes), "gifts_id")
        .select(*OFFER_KEYS, "fine_class")
        .distinct()
    )
    first_purchases = (
        parse_purchases(events)
        .filter(F.col("cnt") > 0)
        .join(
            broadcast_if_small(catalogue.select("item", "matrix_item", "fine_class")),
            "item",
        )
        .groupBy("account_id", "fine_class", "matrix_item")
        .agg(F.min("event_time").alias("time"))
        .groupBy("account_id", "fine_class")
        .agg(F.collect_list("time").alias("times"))
    )
    return (
        offered_classes.join(first_purchases, ["account_id", "fine_class"], "left")
        .groupBy("fine_class")
        .agg(
            F.count("*").alias("offers"),
            F.count_if(F.exists("times", converts)).alias("taken_up"),
        )
        .withColumn("uptake_rate", F.col("taken_up") / F.col("offers"))
    )


def compute_offer_funnel(offer_log: DataFrame, events: DataFrame) -> DataFrame:
    """Compute offers, claims, mean days to claim and conversions per report date."""
    return (
        match_offer_claims(offer_log, events)
        .join(
            with_conversion_flag(offer_log.select(OFFER_KEYS).distinct(), events),
            OFFER_KEYS,
        )
        .groupBy(F.to_date("report_time").alias("report_date"))
        .agg(
            F.count("*").alias("offers"),
            F.count("claim_time").alias("claimed"),
            F.avg("wait_days").alias("mean_wait_days"),
            F.count_if("converted").alias("converted"),
        )
    )


def compute_first_payment_cohorts(
    offer_log: DataFrame, events: DataFrame, players: DataFrame
) -> DataFrame:
    """Count players, payers and first payments attributed to an offer per weekly registration cohort."""
    first_payments = payers(events).select("account_id", "first_paid")
    with_prior_offer = asof_join_backward(
        first_payments, offer_log.select(OFFER_KEYS), "report_time"
    )
    return (
        get_registrations(players)
        .dropna()
        .join(with_prior_offer, "account_id", "left")
        .groupBy(week_start("register_time").alias("register_week"))
        .agg(
            F.count("*").alias("players"),
            F.count("first_paid").alias("payers"),
            F.count_if(converts(F.col("first_paid"))).alias("paid_after_offer"),
            F.avg(days_between("register_time", "first_paid")).alias(
                "mean_days_to_pay"
            ),
        )
    )


def evaluate_ab_test(
    offer_log: DataFrame, events: DataFrame, start_time: datetime
) -> DataFrame:
    """Run a two-proportion z-test on the conversion rates of groups A and B, per tier and overall ('all').

    Each account is counted once, in the group and tier of its first offer since ``start_time``.
    """
    first_offers = (
        offer_log.filter(F.col("report_time") >= timestamp_ntz_literal(start_time))
        .filter(
            F.col("ab_group").isin("A", "B") & F.col("pred_proba").isin(*rules.TIERS)
        )
        .groupBy("account_id")
        .agg(F.min(F.struct("report_time", "ab_group", "pred_proba")).alias("first"))
        .select("account_id", "first.*")
    )
    is_group_a = F.col("ab_group") == "A"
    is_converted = F.col("converted")
    counts = (
        with_conversion_flag(first_offers, events)
        .withColumn("tier", F.explode(F.array("pred_proba", F.lit("all"))))
        .groupBy("tier")
        .agg(
            F.count_if(is_group_a).alias("accounts_a"),
            F.count_if(is_group_a & is_converted).alias("converted_a"),
            F.count_if(~is_group_a).alias("accounts_b"),
            F.count_if(~is_group_a & is_converted).alias("converted_b"),
        )
    )
    size_a, conversions_a, size_b, conversions_b = map(F.col, counts.columns[1:])
    rate_diff = F.try_divide(conversions_a, size_a) - F.try_divide(
        conversions_b, size_b
    )
    pooled_rate = F.try_divide(conversions_a + conversions_b, size_a + size_b)
    variance = (
        pooled_rate
        * (1 - pooled_rate)
        * (F.try_divide(F.lit(1), size_a) + F.try_divide(F.lit(1), size_b))
    )
    tiers = create_local_df(
        offer_log.sparkSession,
        [(tier,) for tier in (*rules.TIERS, "all")],
        "tier string",
    )
    return (
        tiers.join(counts, "tier", "left")
        .fillna(0)
        .withColumns(
            {
                "rate_gap": rate_diff,
                "z_score": F.try_divide(rate_diff, F.sqrt(variance)),
            }
        )
    )


def find_rule_violations(
    offer_log: DataFrame, events: DataFrame, players: DataFrame
) -> DataFrame:
    """Find offers sent to payers, accounts below the minimum tenure or accounts still in cooldown."""
    offers = offer_log.select(OFFER_KEYS)
    earlier_claims = match_offer_claims(offer_log, events).withColumnRenamed(
        "report_time", "earlier_offer"
    )
    in_cooldown = F.col("free_date").isNull() | (
        F.col("free_date") > F.to_date("report_time")
    )
    return (
        asof_join_backward(offers, offers, "earlier_offer")
        .join(earlier_claims, ["account_id", "earlier_offer"], "left")
        .join(payers(events), "account_id", "left")
        .join(get_registrations(players), "account_id", "left")
        .select(
            *OFFER_KEYS,
            F.coalesce(F.col("first_paid") <= F.col("report_time"), F.lit(False)).alias(
                "was_payer"
            ),
            (~is_tenured("report_time")).alias("too_new"),
            (F.col("earlier_offer").isNotNull() & in_cooldown).alias("in_cooldown"),
        )
        .filter(F.col("was_payer") | F.col("too_new") | F.col("in_cooldown"))
    )
