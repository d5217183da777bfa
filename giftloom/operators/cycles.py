"""Per-account simulation of the offer, claim and cooldown cycle.

Each account's cycle is driven only by its own logins, so it is computed in one array aggregation instead of one
job per day. Logins are first reduced to at most two per day, so the date range bounds the size of each array.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from giftloom import rules
from giftloom.functions.times import days_between, hours_interval, timestamp_ntz_literal
from giftloom.operators.audience import (
    is_tenured,
    get_login_times,
    payers,
    get_registrations,
)


def _simulate_offers(visits: Column) -> Column:
    """Reduce an account's ordered visits to an array of (``offer_time``, ``claim_time``) structs.

    Each visit has a ``login`` time and an evaluation time, ``judged``. A visit claims the pending offer if there
    is one. Otherwise it creates a new offer, unless the account is in cooldown or ``first_paid`` has passed.
    """

    def build_offer(offer_time: Column, claim_time: Column) -> Column:
        return F.struct(
            offer_time.alias("offer_time"),
            claim_time.cast("timestamp_ntz").alias("claim_time"),
        )

    def apply_visit(offers: Column, visit: Column) -> Column:
        last_offer = F.try_element_at(offers, F.lit(-1))
        is_pending = last_offer.isNotNull() & last_offer.claim_time.isNull()
        in_cooldown = (
            days_between(last_offer.claim_time, visit.judged) <= rules.COOLDOWN_DAYS
        )
        claimed_offers = F.array_append(
            F.slice(offers, 1, F.size(offers) - 1),
            build_offer(last_offer.offer_time, visit.login),
        )
        return (
            F.when(is_pending, claimed_offers)
            .when(in_cooldown | (F.col("first_paid") <= visit.judged), offers)
            .otherwise(F.array_append(offers, build_offer(visit.judged, F.lit(None))))
        )

    empty_offers = F.array().cast(
        "array<struct<offer_time: timestamp_ntz, claim_time: timestamp_ntz>>"
    )
    return F.aggregate(
        F.filter(visits, lambda visit: is_tenured(visit.login)),
        empty_offers,
        apply_visit,
    )


def explode_offers(accounts: DataFrame) -> DataFrame:
    """Explode each account's ``offers`` into one row per offer, with a 1-based ``offer_no``."""
    offers = accounts.select(
        "account_id", F.posexplode_outer("offers").alias("place", "offer")
    )
    return offers.filter(F.col("place").isNotNull()).select(
        "account_id", (F.col("place") + 1).alias("offer_no"), "offer.*"
    )


def get_logins_in_run_windows(
    events: DataFrame, first_run: datetime, last_run: datetime
) -> DataFrame:
    """Return logins within the lookback window of any daily run from ``first_run`` to ``last_run``."""
    window_start = timestamp_ntz_literal(first_run) - hours_interval(rules.ACTIVE_HOURS)
    return get_login_times(events).filter(
        F.col("event_time").between(window_start, timestamp_ntz_literal(last_run))
    )


def simulate_daily_offers(
    events: DataFrame,
    players: DataFrame,
    servable_accounts: DataFrame,
    first_run: datetime,
    last_run: datetime,
) -> DataFrame:
    """Simulate the offers made by daily runs from ``first_run`` to ``last_run``, starting with an empty ledger.

    Only ``servable_accounts`` receive offers. A payment takes effect from the first run at or after it.
    """
    first_run_time = timestamp_ntz_literal(first_run)
    login_time = F.col("event_time")
    run_on_login_day = first_run_time + F.make_dt_interval(
        days_between(first_run_time, login_time)
    )
    visits = (
        get_logins_in_run_windows(events, first_run, last_run)
        .withColumn(
            "judged",
            F.explode(F.array(run_on_login_day, run_on_login_day + hours_interval(24))),
        )
        .filter(
            F.col("judged").between(first_run_time, timestamp_ntz_literal(last_run))
        )
        .filter(
            login_time.between(
                F.col("judged") - hours_interval(rules.ACTIVE_HOURS), F.col("judged")
            )
        )
        .groupBy("account_id", "judged")
        .agg(F.min(login_time).alias("login"))
        .groupBy("account_id")
        .agg(F.sort_array(F.collect_list(F.struct("judged", "login"))).alias("visits"))
    )
    accounts = (
        visits.join(servable_accounts, "account_id", "left_semi")
        .join(get_registrations(players), "account_id")
        .join(payers(events), "account_id", "left")
    )
    return explode_offers(
        accounts.withColumn("offers", _simulate_offers(F.col("visits")))
    )


def with_offers_at_login(accounts: DataFrame, players: DataFrame) -> DataFrame:
    """Add ``offers`` simulated from ``logins`` and ``first_paid``, evaluating eligibility at each login."""
    visits = F.transform(
        "logins",
        lambda login_time: F.struct(
            login_time.alias("judged"), login_time.alias("login")
        ),
    )
    with_registrations = accounts.join(get_registrations(players), "account_id", "left")
    return with_registrations.select(
        *accounts.columns, _simulate_offers(visits).alias("offers")
    )
