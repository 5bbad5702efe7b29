"""Time periods and calendar units in UTC, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_format,
    date_from_unix_date,
    floor,
    format_string,
    lit,
    pmod,
    timestamp_micros,
    timestamp_seconds,
    trunc,
    unix_micros,
    unix_seconds,
)

PERIOD_SECONDS = 300
DAY_SECONDS = 86_400
MICROS = 1_000_000


def period_start(ts: Column | str, seconds: int = PERIOD_SECONDS) -> Column:
    """Floor a timestamp to the start of its epoch-aligned period."""
    epoch_seconds = unix_seconds(ts)
    return timestamp_seconds(epoch_seconds - pmod(epoch_seconds, lit(seconds)))


def add_seconds(ts: Column | str, seconds: int) -> Column:
    """Add elapsed seconds to a timestamp, unaffected by daylight saving time."""
    return timestamp_micros(unix_micros(ts) + seconds * MICROS)


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of microseconds from `start` to `end`."""
    return unix_micros(end) - unix_micros(start)


def utc_day(ts: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(floor(unix_seconds(ts) / DAY_SECONDS).cast("int"))


def utc_month(ts: Column | str) -> Column:
    """Return the first day of a timestamp's month in UTC."""
    return trunc(utc_day(ts), "month")


def format_utc_timestamp(ts: Column | str) -> Column:
    """Format a timestamp in UTC, truncated to seconds, e.g. 20250301T093000Z."""
    second = pmod(unix_seconds(ts), lit(DAY_SECONDS))
    day = date_format(utc_day(ts), "yyyyMMdd")
    return format_string(
        "%sT%02d%02d%02dZ",
        day,
        floor(second / 3600),
        floor(second / 60) % 60,
        second % 60,
    )
