"""Helpers for epoch hours: integer hours since the Unix epoch, so adjacent hours differ by one."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    floor,
    timestamp_seconds,
    unix_date,
    unix_micros,
    unix_seconds,
)

HOURS_PER_DAY = 24
SECONDS_PER_HOUR = 3600


def hour_number(timestamp: Column | str) -> Column:
    """Return the epoch hour that contains a timestamp."""
    return floor(unix_seconds(timestamp) / SECONDS_PER_HOUR)


def hour_start(epoch_hour: Column) -> Column:
    """Return the start timestamp of an epoch hour."""
    return timestamp_seconds(epoch_hour * SECONDS_PER_HOUR)


def midnight_hour(date: Column | str) -> Column:
    """Return the epoch hour of midnight UTC on the given date."""
    return unix_date(date).cast("bigint") * HOURS_PER_DAY


def hours_between(start: Column | str, end: Column | str) -> Column:
    """Return the fractional hours from `start` to `end`, with microsecond precision."""
    return (unix_micros(end) - unix_micros(start)) / (SECONDS_PER_HOUR * 1_000_000)
