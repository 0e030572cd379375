"""Strict UTC time handling, independent of the session time zone. Invalid input returns null."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    date_sub,
    floor,
    lit,
    timestamp_seconds,
    unix_seconds,
    weekday,
    when,
)

from touchline.functions.columns import ColumnOrName, to_column

SECONDS_PER_DAY = 86_400

# Epoch seconds of 0001-01-01T00:00:00Z and 9999-12-31T23:59:59Z.
FIRST_EPOCH_SECOND = -62_135_596_800
LAST_EPOCH_SECOND = 253_402_300_799

_DATE = r"(?!0000)\d{4}-\d\d-\d\d"


def parse_instant(text: ColumnOrName) -> Column:
    """`2024-03-09T15:30:00Z` as a timestamp."""
    text = to_column(text)
    return when(text.rlike(rf"\A{_DATE}T\d\d:\d\d:\d\dZ\z"), text.try_cast("timestamp"))


def parse_hour(text: ColumnOrName) -> Column:
    """Parse a string like `2024-03-09T15:00` as a timestamp, assuming UTC."""
    return parse_instant(concat(to_column(text), lit(":00Z")))


def parse_date(text: ColumnOrName) -> Column:
    """Parse a string like `2024-03-09` as a date."""
    text = to_column(text)
    return when(text.rlike(rf"\A{_DATE}\z"), text.try_cast("date"))


def from_epoch(seconds: ColumnOrName) -> Column:
    """Convert epoch seconds to a timestamp, or null outside the years 1 to 9999."""
    seconds = to_column(seconds)
    in_range = seconds.between(FIRST_EPOCH_SECOND, LAST_EPOCH_SECOND)
    return timestamp_seconds(when(in_range, seconds))


def to_utc_date(timestamp: ColumnOrName) -> Column:
    """Return the UTC calendar date of a timestamp."""
    epoch_days = floor(unix_seconds(to_column(timestamp)) / SECONDS_PER_DAY)
    return date_from_unix_date(epoch_days.cast("int"))


def start_of_week(day: ColumnOrName) -> Column:
    """Return the Monday of the week containing the date."""
    return date_sub(to_column(day), weekday(to_column(day)))


def whole_days_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the number of 24-hour periods from `start` to `end`, rounded down."""
    seconds = unix_seconds(to_column(end)) - unix_seconds(to_column(start))
    return floor(seconds / SECONDS_PER_DAY).cast("int")


def is_within_interval(
    timestamp: ColumnOrName, start: ColumnOrName, duration: timedelta
) -> Column:
    """Check whether a timestamp is between `start` and `start + duration`, inclusive."""
    elapsed = unix_seconds(to_column(timestamp)) - unix_seconds(to_column(start))
    return elapsed.between(0, int(duration.total_seconds()))
