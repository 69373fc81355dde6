"""Event counts per time window, for both batch and streaming DataFrames."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull, window

from streamgauge.functions.clock import (
    to_interval_string,
    floor_timestamp,
    shift_timestamp,
)

WINDOW = timedelta(minutes=1)
WATERMARK_DELAY = timedelta(minutes=10)


def event_window(width: timedelta = WINDOW) -> Column:
    """Return a tumbling window on ``event_time``. Spark drops rows with a null event time."""
    return window("event_time", to_interval_string(width))


def window_start() -> Column:
    """Return the start of the row's window, or null if ``event_time`` is null."""
    return floor_timestamp("event_time", WINDOW)


def with_window_start(events: DataFrame) -> DataFrame:
    """Drop events with a null ``event_time`` and add the window ``start`` column."""
    return events.filter(isnotnull("event_time")).withColumn("start", window_start())


def window_end(start: Column | str) -> Column:
    """Return the exclusive end of the window that begins at ``start``."""
    return shift_timestamp(start, WINDOW)


def with_watermark(events: DataFrame, delay: timedelta = WATERMARK_DELAY) -> DataFrame:
    """Set a watermark to close windows ending ``delay`` or more before the max ``event_time``."""
    return events.withWatermark("event_time", to_interval_string(delay))


def count_per_window(events: DataFrame, width: timedelta = WINDOW) -> DataFrame:
    """Count rows per window and id, as ``window_start``, ``window_end``, ``id`` and ``count``.

    Columns are deliberately referenced by name: a Column resolved before the watermark was set
    lacks the watermark metadata, so append mode would reject the aggregation.
    """
    return (
        events.groupBy(event_window(width), "id")
        .count()
        .select(
            col("window.start").alias("window_start"),
            col("window.end").alias("window_end"),
            "id",
            "count",
        )
    )


def count_per_start(events: DataFrame, width: timedelta = WINDOW) -> DataFrame:
    """Return :func:`count_per_window` projected to ``start``, ``id`` and ``count``."""
    counts = count_per_window(events, width)
    return counts.select(col("window_start").alias("start"), "id", "count")
