"""Helpers for processing events in arrival (commit) order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    lit,
    timestamp_micros,
    unix_micros,
)

from streamgauge.functions.clock import HOUR, floor_timestamp


def split_at_last_hour(events: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split events into those from completed arrival hours and those from the latest one."""
    (cutoff,) = events.agg(
        unix_micros(floor_timestamp(F.max("arrived_at"), HOUR))
    ).first()
    in_completed_hour = col("arrived_at") < timestamp_micros(lit(cutoff or 0))
    return events.filter(in_completed_hour), events.filter(~in_completed_hour)


def event_totals() -> list[Column]:
    """Return aggregate expressions for reconciling two copies of the same events."""
    return [
        count("*").alias("row_count"),
        count_distinct("id").alias("id_count"),
        F.max("event_time").alias("max_event_time"),
    ]
