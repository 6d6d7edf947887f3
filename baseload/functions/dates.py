"""Date and time arithmetic on timezone-naive timestamps.

`date_trunc` and similar functions convert to the session time zone first, which shifts hours
around DST transitions. These helpers use only `timestamp_ntz` and `date`, so their results are
independent of the session time zone.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, trunc, unix_date

from baseload.parameters import HOURS_PER_DAY, Period

SECONDS_PER_HOUR = 3600


def timestamp_literal(value: date | datetime) -> Column:
    """Return a `timestamp_ntz` literal, treating a date as midnight."""
    return expr(f"TIMESTAMP_NTZ '{value.isoformat()}'")


def in_period(timestamp: Column, period: Period) -> Column:
    """Check whether the timestamp is within the period. Supports predicate pushdown."""
    return (timestamp >= timestamp_literal(period.start)) & (
        timestamp < timestamp_literal(period.end)
    )


def epoch_day(timestamp: Column) -> Column:
    """Return the number of whole days since the Unix epoch."""
    return unix_date(timestamp.cast("date"))


def epoch_hour(timestamp: Column) -> Column:
    """Return the number of whole hours since the Unix epoch."""
    return epoch_day(timestamp) * HOURS_PER_DAY + F.hour(timestamp)


def epoch_hour_to_timestamp(hour: Column) -> Column:
    """Convert an `epoch_hour` value to the timestamp at the start of that hour."""
    return timestamp_literal(date(1970, 1, 1)) + expr("INTERVAL 1 HOUR") * hour


def hour_of_period(period: Period, offset: Column) -> Column:
    """Return the timestamp at a zero-based hour offset from the start of the period."""
    return epoch_hour_to_timestamp(offset + period.first_day * HOURS_PER_DAY)


def month_start(timestamp: Column) -> Column:
    """Return the first day of the timestamp's month."""
    return trunc(timestamp.cast("date"), "month")


def inclusive_end(timestamp: Column) -> Column:
    """Convert an exclusive end timestamp to an inclusive one."""
    return timestamp - expr("INTERVAL 1 MICROSECOND")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the exact number of seconds from `start` to `end`, negative if `end` is earlier."""
    return (end - start).cast("decimal(18,6)")
