"""UTC timestamp arithmetic on epoch microseconds, unaffected by daylight saving time."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    lit,
    pmod,
    timestamp_micros,
    unix_micros,
    when,
)

from streamgauge.functions.numbers import floor_div

MILLISECOND = timedelta(milliseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

# Timestamp format used in Spark progress reports, e.g. 2025-01-31T23:59:59.123Z.
ISO_TIMESTAMP_PATTERN = r"\A\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3}Z\z"


def to_micros(duration: timedelta) -> int:
    """Convert a duration to whole microseconds."""
    return duration // timedelta(microseconds=1)


def to_interval_string(duration: timedelta) -> str:
    """Format a duration as an interval string for windows, watermarks and triggers."""
    for unit, unit_name in ((MINUTE, "minutes"), (SECOND, "seconds")):
        if not duration % unit:
            return f"{duration // unit} {unit_name}"
    return f"{duration // MILLISECOND} milliseconds"


def time_bucket_index(timestamp: Column | str, interval: timedelta) -> Column:
    """Return the index of the timestamp's ``interval``-sized bucket, counted from the Unix epoch."""
    return floor_div(unix_micros(timestamp), to_micros(interval))


def floor_timestamp(timestamp: Column | str, interval: timedelta) -> Column:
    """Round a timestamp down to a multiple of ``interval``, such as its UTC minute or hour."""
    epoch_micros = unix_micros(timestamp)
    return timestamp_micros(epoch_micros - pmod(epoch_micros, lit(to_micros(interval))))


def shift_timestamp(timestamp: Column | str, offset: timedelta) -> Column:
    """Shift a timestamp by exactly ``offset``, which may be negative."""
    return timestamp_micros(unix_micros(timestamp) + to_micros(offset))


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the microseconds from ``start`` to ``end``, negative if ``end`` is earlier."""
    return unix_micros(end) - unix_micros(start)


def hours_between(start: Column | str, end: Column | str) -> Column:
    """Return the fractional hours from ``start`` to ``end``."""
    return micros_between(start, end) / to_micros(HOUR)


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(time_bucket_index(timestamp, DAY).cast("int"))


def parse_timestamp(text: Column) -> Column:
    """Parse a progress report timestamp, returning null for other formats and invalid dates."""
    return when(text.rlike(ISO_TIMESTAMP_PATTERN), text.try_cast("timestamp_ltz"))
