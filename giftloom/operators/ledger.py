"""Operations on the cooldown ledger, which limits how often a player receives offers.

An account that receives an offer is recorded with a null ``claimed_date``. Its next login claims the offer and
sets that date. The entry expires once the claim is more than seven days old, allowing another offer.
"""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from giftloom import rules
from giftloom.functions.times import days_between, timestamp_ntz_literal
from giftloom.operators.audience import get_login_times
from giftloom.operators.timeline import asof_join_forward
from giftloom.runtime import prefilter


def filter_unexpired(ledger: DataFrame, as_of: datetime) -> DataFrame:
    """Return entries that still block a new offer. Unclaimed entries never expire."""
    cutoff_date = F.lit(as_of.date() - timedelta(days=rules.COOLDOWN_DAYS))
    claimed_date = F.col("claimed_date")
    return ledger.filter(claimed_date.isNull() | (claimed_date >= cutoff_date)).select(
        "account_id", claimed_date
    )


def blank(ledger: DataFrame) -> DataFrame:
    """Return entries whose offer has not been claimed yet."""
    return ledger.filter(F.col("claimed_date").isNull())


def refresh(ledger: DataFrame, active_players: DataFrame, as_of: datetime) -> DataFrame:
    """Drop expired entries, then fill null claim dates with the ``login_date`` from ``active_players``.

    ``status`` is 'cooling' if previously claimed, 'stamped' if claimed in this refresh, and 'waiting' otherwise.
    """
    status = (
        F.when(F.col("claimed_date").isNotNull(), "cooling")
        .when(F.col("login_date").isNotNull(), "stamped")
        .otherwise("waiting")
    )
    claimed_date = F.coalesce("claimed_date", "login_date")
    return (
        filter_unexpired(ledger, as_of)
        .join(active_players, "account_id", "left")
        .select(
            "account_id", claimed_date.alias("claimed_date"), status.alias("status")
        )
    )


def add_offers(ledger: DataFrame, offered_accounts: DataFrame) -> DataFrame:
    """Upsert an unclaimed entry for each offered account. ``status`` is 'inserted', 'reset' or 'untouched'."""
    existing = ledger.select("account_id", "claimed_date", F.lit(True).alias("listed"))
    updates = (
        offered_accounts.select("account_id")
        .dropna()
        .distinct()
        .withColumn("offered", F.lit(True))
    )
    is_unchanged = F.col("offered").isNull()
    return existing.join(updates, "account_id", "full").select(
        "account_id",
        F.when(is_unchanged, F.col("claimed_date")).alias("claimed_date"),
        F.when(is_unchanged, "untouched")
        .when(F.col("listed"), "reset")
        .otherwise("inserted")
        .alias("status"),
    )


def _get_latest_time(
    df: DataFrame, time_col: str, as_of: datetime, output_col: str
) -> DataFrame:
    return (
        df.filter(F.col(time_col) <= timestamp_ntz_literal(as_of))
        .groupBy("account_id")
        .agg(F.max(time_col).alias(output_col))
    )


def rebuild(offer_log: DataFrame, events: DataFrame, as_of: datetime) -> DataFrame:
    """Rebuild the ledger from delivered offers and logins up to ``as_of``."""
    latest_offers = _get_latest_time(offer_log, "report_time", as_of, "report_time")
    logins = get_login_times(events).filter(
        F.col("event_time") <= timestamp_ntz_literal(as_of)
    )
    claims = asof_join_forward(
        latest_offers,
        prefilter(logins, latest_offers.select("account_id")),
        "claim_time",
    )
    return filter_unexpired(
        claims.withColumn("claimed_date", F.to_date("claim_time")), as_of
    )


def reconcile(rebuilt: DataFrame, stored: DataFrame) -> DataFrame:
    """Compare two ledgers. ``verdict`` labels the stored entry as 'match', 'differs', 'missing' or 'extra'."""

    def tag_source(ledger: DataFrame, source: str) -> DataFrame:
        return ledger.select(
            "account_id",
            F.col("claimed_date").alias(f"{source}_date"),
            F.lit(1).alias(source),
        )

    match_status = (
        F.when(F.col("stored").isNull(), "missing")
        .when(F.col("rebuilt").isNull(), "extra")
        .when(F.col("rebuilt_date").eqNullSafe(F.col("stored_date")), "match")
        .otherwise("differs")
    )
    joined = tag_source(rebuilt, "rebuilt").join(
        tag_source(stored, "stored"), "account_id", "full"
    )
    return joined.select(
        "account_id", "rebuilt_date", "stored_date", match_status.alias("verdict")
    )


def find_unclaimed(
    ledger: DataFrame,
    offer_log: DataFrame,
    events: DataFrame,
    as_of: datetime,
    stale_after_days: int = 30,
) -> DataFrame:
    """Return unclaimed entries with their last offer and login times, flagging inactive accounts as ``stale``."""
    idle_days = days_between("last_login", timestamp_ntz_literal(as_of))
    return (
        blank(ledger)
        .select("account_id")
        .join(
            _get_latest_time(offer_log, "report_time", as_of, "last_offer"),
            "account_id",
            "left",
        )
        .join(
            _get_latest_time(
                get_login_times(events), "event_time", as_of, "last_login"
            ),
            "account_id",
            "left",
        )
        .withColumns(
            {
                "idle_days": idle_days,
                "stale": F.coalesce(idle_days > stale_after_days, F.lit(True)),
            }
        )
    )
