"""UTC calendar values and exact durations, computed from Unix epoch microseconds."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    date_from_unix_date,
    floor,
    lit,
    pmod,
    timestamp_micros,
    try_subtract,
    unix_micros,
    weekday,
    when,
)

SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

# Browser databases store microseconds since 1601-01-01; this is the offset from that date to the Unix epoch.
BROWSER_EPOCH_OFFSET = 11_644_473_600 * SECOND

DAY_NAMES = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)

# Inclusive hour range for each time-of-day bucket; all other hours map to "Night".
DAYTIME_HOURS = {"Morning": (5, 11), "Afternoon": (12, 16), "Evening": (17, 21)}
TIMES_OF_DAY = (*DAYTIME_HOURS, "Night")


def floor_to(micros: Column, interval: int) -> Column:
    """Round ``micros`` down to a multiple of ``interval``, including negative (pre-1970) values."""
    return micros - pmod(micros, lit(interval))


def epoch_day(time: Column | str) -> Column:
    """Return the number of days since 1970-01-01."""
    return (floor_to(unix_micros(time), DAY) / DAY).cast("int")


def utc_date(time: Column | str) -> Column:
    """Return the date in UTC."""
    return date_from_unix_date(epoch_day(time))


def utc_hour(time: Column | str) -> Column:
    """Return the hour of the day in UTC (0 to 23)."""
    return floor(pmod(unix_micros(time), lit(DAY)) / HOUR)


def utc_weekday(time: Column | str) -> Column:
    """Return the day of the week in UTC (Monday is 0)."""
    return weekday(utc_date(time)).cast("bigint")


def time_of_day(hour: Column) -> Column:
    """Return the time-of-day label for ``hour``."""
    cases = [
        when(hour.between(first, last), label)
        for label, (first, last) in DAYTIME_HOURS.items()
    ]
    return coalesce(*cases, lit("Night"))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed time in fractional seconds."""
    return (unix_micros(end) - unix_micros(start)) / SECOND


def from_browser_time(micros_since_1601: Column) -> Column:
    """Convert browser epoch microseconds to a timestamp without floating-point arithmetic."""
    return timestamp_micros(try_subtract(micros_since_1601, lit(BROWSER_EPOCH_OFFSET)))
