"""Filter predicates for login, payment and free purchase events."""

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from giftloom import rules
from giftloom.functions.times import timestamp_ntz_literal


def _is_player_event(event_name: str) -> Column:
    return (F.col("part_event") == event_name) & F.col("account_id").isNotNull()


def _is_in_history() -> Column:
    return F.col("part_date") >= F.lit(rules.HISTORY_START)


def is_login() -> Column:
    """Match player logins, excluding guests."""
    return _is_player_event(rules.LOGIN_EVENT)


def is_recent_login(as_of: datetime) -> Column:
    """Match logins in the 24 hours ending at ``as_of`` (both bounds inclusive), regardless of partition date."""
    window_start = as_of - timedelta(hours=rules.ACTIVE_HOURS)
    return is_login() & F.col("event_time").between(
        timestamp_ntz_literal(window_start), timestamp_ntz_literal(as_of)
    )


def is_payment() -> Column:
    """Match real-money payments by players."""
    return _is_player_event(rules.PAYMENT_EVENT)


def is_disqualifying_payment() -> Column:
    """Match payments that make an account ineligible for offers."""
    return is_payment() & _is_in_history()


def is_free_purchase() -> Column:
    """Match shop purchases that cost no paid currency."""
    is_free = (F.col("part_event") == rules.PURCHASE_EVENT) & (
        F.col("diamond_consume_amount") == 0
    )
    return is_free & _is_in_history()
