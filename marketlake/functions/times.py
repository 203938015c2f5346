"""UTC date and time helpers that use epoch offsets to be independent of the session time zone."""

from dataclasses import dataclass
from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    date_from_unix_date,
    floor,
    lit,
    pmod,
    timestamp_micros,
    timestamp_millis,
    timestamp_seconds,
    unix_date,
    unix_micros,
    unix_millis,
    unix_seconds,
)

# Durations in seconds.
MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR

MICROS_PER_SECOND = 1_000_000


@dataclass(frozen=True)
class Age:
    """A row age threshold in calendar months and days."""

    months: int = 0
    days: int = 0


def as_utc(moment: datetime | None = None) -> datetime:
    """Convert a datetime to UTC. Naive values are assumed to be UTC; None means now."""
    if moment is None:
        return datetime.now(UTC)
    return (
        moment.replace(tzinfo=UTC) if moment.tzinfo is None else moment.astimezone(UTC)
    )


def time_literal(moment: datetime | None = None) -> Column:
    """Return a timestamp literal for the datetime, normalized with :func:`as_utc`."""
    return lit(as_utc(moment))


def truncate_to_millis(timestamp: Column) -> Column:
    """Truncate a timestamp to milliseconds, the precision used by the store."""
    return timestamp_millis(unix_millis(timestamp))


def add_seconds(timestamp: Column, seconds: Column | int) -> Column:
    """Add a whole number of seconds to a timestamp."""
    offset_micros = lit(seconds).cast("bigint") * MICROS_PER_SECOND
    return timestamp_micros(unix_micros(timestamp) + offset_micros)


def millis_between(start: Column, end: Column) -> Column:
    """Return the milliseconds from ``start`` to ``end``, truncating both to milliseconds first."""
    return unix_millis(end) - unix_millis(start)


def time_bucket_index(timestamp: Column, seconds: int) -> Column:
    """Return the index of the timestamp's fixed-width bucket, counted from the Unix epoch."""
    return floor(unix_seconds(timestamp) / seconds)


def time_bucket_start(timestamp: Column, seconds: int) -> Column:
    """Round a timestamp down to the start of its bucket (see :func:`time_bucket_index`)."""
    return timestamp_seconds(time_bucket_index(timestamp, seconds) * seconds)


def utc_date(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(time_bucket_index(timestamp, DAY).cast("int"))


def utc_month(timestamp: Column) -> Column:
    """Return the UTC month of a timestamp as ``year * 100 + month``."""
    day = utc_date(timestamp)
    return F.year(day) * 100 + F.month(day)


def month_of(moment: datetime) -> int:
    """Return the UTC month of a Python datetime, in the same format as :func:`utc_month`."""
    moment = as_utc(moment)
    return moment.year * 100 + moment.month


def has_reached_age(timestamp: Column, age: Age, as_of: datetime) -> Column:
    """Check whether the timestamp, truncated to seconds, plus ``age`` is at or before ``as_of``.

    The age is added to the timestamp instead of being subtracted from ``as_of`` because month
    arithmetic clamps to month end: 29, 30 and 31 August all become six months old on 28 February.
    """
    due_day = (
        unix_date(add_months(utc_date(timestamp), age.months)).cast("bigint") + age.days
    )
    due_seconds = due_day * DAY + pmod(unix_seconds(timestamp), lit(DAY))
    return due_seconds <= unix_seconds(time_literal(as_of))


def latest_month_with_age(age: Age, as_of: datetime) -> int:
    """Return the latest month whose rows can have reached ``age``, for partition pruning."""
    cutoff = as_utc(as_of) - timedelta(days=age.days)
    year, month = divmod(cutoff.year * 12 + cutoff.month - 1 - age.months, 12)
    return year * 100 + month + 1
