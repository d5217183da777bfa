"""Date and time arithmetic on local timestamps, independent of the session time zone."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Return ``timestamp`` as a literal without a time zone."""
    return F.lit(timestamp.isoformat(" ")).cast("timestamp_ntz")


def hours_interval(hours: int | Column) -> Column:
    """Return an interval of the given number of hours."""
    return F.make_dt_interval(hours=F.lit(hours))


def days_between(start: str | Column, end: str | Column) -> Column:
    """Return the number of calendar days from ``start`` to ``end``, ignoring the time of day."""
    return F.datediff(F.to_date(end), F.to_date(start))


def epoch_minutes(timestamp: str | Column) -> Column:
    """Return the minutes since the Unix epoch, rounded down."""
    return (
        F.unix_date(F.to_date(timestamp)).cast("bigint") * 1440
        + F.hour(timestamp) * 60
        + F.minute(timestamp)
    )


def epoch_seconds(timestamp: str | Column) -> Column:
    """Return the seconds since the Unix epoch, rounded down."""
    return epoch_minutes(timestamp) * 60 + F.second(timestamp)


def epoch_micros(timestamp: str | Column) -> Column:
    """Return the microseconds since the Unix epoch."""
    return epoch_minutes(timestamp) * 60_000_000 + (
        F.extract(F.lit("SECOND"), timestamp) * 1_000_000
    ).cast("bigint")


def from_epoch_micros(micros: Column) -> Column:
    """Convert epoch microseconds to a local timestamp. This is the inverse of ``epoch_micros``."""
    return timestamp_ntz_literal(datetime(1970, 1, 1)) + micros * F.expr(
        "INTERVAL '0.000001' SECOND"
    )


def week_start(timestamp: str | Column) -> Column:
    """Return the Monday on or before a date or timestamp."""
    return F.date_sub(F.to_date(timestamp), F.weekday(F.to_date(timestamp)))
