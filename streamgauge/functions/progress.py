"""Metrics derived from a single streaming query progress report."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    bitwise_not,
    coalesce,
    col,
    lit,
    map_entries,
    sort_array,
    struct,
    timestamp_micros,
    transform,
    unix_micros,
    when,
)

from streamgauge.functions.clock import MILLISECOND, to_micros, parse_timestamp
from streamgauge.functions.numbers import array_sum, finite_or_null

TRIGGER_EXECUTION_KEY = "triggerExecution"


def sum_state_metric(metric: str) -> Column:
    """Sum a metric across the report's stateful operators, returning null if none reports it."""
    return array_sum(col("state_operators")[metric])


def state_rows() -> Column:
    """Return the number of keys in the state store after the batch."""
    return sum_state_metric("num_rows_total")


def batch_end() -> Column:
    """Return the batch completion timestamp."""
    return timestamp_micros(
        unix_micros("ts") + col("batch_duration_ms") * to_micros(MILLISECOND)
    )


def is_behind() -> Column:
    """Return whether the input rate exceeds the processing rate; false if either is null or non-finite."""
    is_lagging = finite_or_null(col("input_rows_per_second")) > finite_or_null(
        col("processed_rows_per_second")
    )
    return coalesce(is_lagging, lit(False))


def phase_durations() -> Column:
    """Return the batch's phase durations as an array of (key, value), sorted by phase name."""
    return sort_array(
        F.filter(
            map_entries("duration_ms"),
            lambda phase: (phase["key"] != TRIGGER_EXECUTION_KEY)
            & phase["value"].isNotNull(),
        )
    )


def longest_phase() -> Column:
    """Return the name of the longest phase, breaking ties by ascending name."""
    sort_keys = transform(
        phase_durations(),
        lambda phase: struct(bitwise_not(phase["value"]), phase["key"].alias("key")),
    )
    return array_min(sort_keys)["key"]


def event_time_stat(key: str) -> Column:
    """Parse an event-time statistic as a timestamp, mapping Spark's unset value (epoch 0) to null."""
    timestamp = parse_timestamp(col("event_time")[key])
    return when(unix_micros(timestamp) > 0, timestamp)
