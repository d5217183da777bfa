"""Active player, payer and offer eligibility calculations.

The event log is always aggregated by account before joining, so highly active accounts do not cause data skew
after the initial scan.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from giftloom import rules
from giftloom.functions.events import (
    is_login,
    is_recent_login,
    is_disqualifying_payment,
)
from giftloom.functions.times import days_between


def get_registrations(players: DataFrame) -> DataFrame:
    """Return each account's earliest ``register_time``, or null if it is unknown."""
    return players.groupBy("account_id").agg(
        F.min("register_time").alias("register_time")
    )


def is_tenured(reference_date: str | Column) -> Column:
    """Check that ``register_time`` is non-null and at least seven calendar days before ``reference_date``."""
    return F.coalesce(
        days_between("register_time", reference_date) >= rules.MIN_TENURE_DAYS,
        F.lit(False),
    )


def get_login_times(events: DataFrame) -> DataFrame:
    """Return the account ID and timestamp of every login event."""
    return events.filter(is_login()).select("account_id", "event_time")


def payers(events: DataFrame) -> DataFrame:
    """Return accounts with a disqualifying payment, along with their first and last such payment times."""
    return (
        events.filter(is_disqualifying_payment())
        .groupBy("account_id")
        .agg(
            F.min("event_time").alias("first_paid"),
            F.max("event_time").alias("last_paid"),
        )
    )


def get_recent_logins(events: DataFrame, as_of: datetime) -> DataFrame:
    """Return accounts that logged in during the last 24 hours, with the earliest login date in that window."""
    return (
        events.filter(is_recent_login(as_of))
        .groupBy("account_id")
        .agg(F.to_date(F.min("event_time")).alias("login_date"))
    )


def summarize_activity(events: DataFrame, as_of: datetime) -> DataFrame:
    """Compute each account's ``login_date`` (null without a recent login) and ``paid`` flag.

    Combines ``get_recent_logins`` and ``payers`` in a single scan.
    """
    first_login = F.min(F.when(is_login(), F.col("event_time")))
    return (
        events.filter(is_recent_login(as_of) | is_disqualifying_payment())
        .groupBy("account_id")
        .agg(
            F.to_date(first_login).alias("login_date"),
            F.bool_or(is_disqualifying_payment()).alias("paid"),
        )
    )


def tenured(logins: DataFrame, players: DataFrame) -> DataFrame:
    """Filter to accounts that met the minimum tenure on their ``login_date`` and add ``tenure_days``."""
    return (
        logins.join(get_registrations(players), "account_id")
        .filter(is_tenured("login_date"))
        .select(
            *logins.columns,
            days_between("register_time", "login_date").alias("tenure_days")
        )
    )


def get_active_players(
    events: DataFrame, players: DataFrame, as_of: datetime
) -> DataFrame:
    """Return players who logged in during the last 24 hours and met the minimum tenure at login."""
    return tenured(get_recent_logins(events, as_of), players)


def with_exclusion_reason(
    activity: DataFrame, players: DataFrame, cooldown_accounts: DataFrame
) -> DataFrame:
    """Label each ``summarize_activity`` row that has a login with the first eligibility rule it fails.

    The reason is stored in ``obstacle``, which is null for eligible accounts.
    """
    exclusion_reason = (
        F.when(F.col("register_time").isNull(), "unregistered")
        .when(~is_tenured("login_date"), "too_new")
        .when(F.col("cooling"), "cooling_down")
        .when(F.col("paid"), "payer")
    )
    return (
        activity.filter(F.col("login_date").isNotNull())
        .join(get_registrations(players), "account_id", "left")
        .join(
            cooldown_accounts.select("account_id", F.lit(True).alias("cooling")),
            "account_id",
            "left",
        )
        .select("account_id", "login_date", exclusion_reason.alias("obstacle"))
    )


def candidates(
    activity: DataFrame, players: DataFrame, cooldown_accounts: DataFrame
) -> DataFrame:
    """Filter ``summarize_activity`` rows to eligible accounts: active, tenured non-payers not in cooldown."""
    return (
        with_exclusion_reason(activity, players, cooldown_accounts)
        .filter(F.col("obstacle").isNull())
        .drop("obstacle")
    )


def daily_audience(events: DataFrame, players: DataFrame) -> DataFrame:
    """Count daily logins, active accounts, tenured accounts and tenured accounts that had not yet paid."""
    daily_logins = (
        get_login_times(events)
        .groupBy("account_id", F.to_date("event_time").alias("login_date"))
        .count()
    )
    is_non_payer = F.col("first_paid").isNull() | (
        F.to_date("first_paid") > F.col("login_date")
    )
    return (
        daily_logins.join(get_registrations(players), "account_id", "left")
        .join(payers(events), "account_id", "left")
        .groupBy("login_date")
        .agg(
            F.sum("count").alias("logins"),
            F.count("*").alias("active"),
            F.count_if(is_tenured("login_date")).alias("tenured"),
            F.count_if(is_tenured("login_date") & is_non_payer).alias("unpaid"),
        )
    )
