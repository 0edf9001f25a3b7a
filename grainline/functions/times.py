"""UTC date and time helpers that are independent of the session time zone."""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from grainline.functions.numbers import floor_div

MICROS_PER_MINUTE = 60_000_000
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def utc_hour(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return F.timestamp_micros(
        floor_div(F.unix_micros(timestamp), MICROS_PER_HOUR) * MICROS_PER_HOUR
    )


def utc_day(timestamp: Column | str) -> Column:
    return F.date_from_unix_date(
        floor_div(F.unix_micros(timestamp), MICROS_PER_DAY).cast("int")
    )


def utc_month(timestamp: Column | str) -> Column:
    """Return the first day of the timestamp's UTC month."""
    return F.trunc(utc_day(timestamp), "month")


def utc_now() -> datetime:
    return datetime.now(UTC)


def as_utc(timestamp: datetime) -> datetime:
    """Convert a datetime to UTC. Naive datetimes are assumed to be UTC already."""
    return (
        timestamp.astimezone(UTC) if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)
    )
