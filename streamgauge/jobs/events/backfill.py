"""Batch backfill of per-minute counts from the stored tables, including all late events."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime, time, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from streamgauge.functions.clock import DAY, utc_date
from streamgauge.operators.windows import with_window_start
from streamgauge.sources.schemas import EVENT_TYPE_BY_TABLE
from streamgauge.sources.stored import SnapshotTable
from streamgauge.sources.tables import read_table, union_all
from streamgauge.sources.workspace import get_job_folder


def filter_by_dates(events: DataFrame, dates: Sequence[date]) -> DataFrame:
    """Filter events to the given UTC dates. The range predicates enable data skipping in the scan."""
    first_day = datetime.combine(min(dates), time(), timezone.utc)
    last_day = datetime.combine(max(dates), time(), timezone.utc)
    event_time = col("event_time")
    return events.filter(
        (event_time >= first_day)
        & (event_time < last_day + DAY)
        & utc_date(event_time).isin(list(dates))
    )


def window_count_backfill(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    dates: Sequence[date] | None = None,
) -> DataFrame:
    """Backfill login and error counts per minute and id into a date-partitioned table.

    If ``dates`` is set, only those partitions are recomputed and overwritten. Returns the full table.
    """
    events = union_all(
        read_table(spark, data_dir, table_name).withColumn("kind", lit(event_type))
        for table_name, event_type in EVENT_TYPE_BY_TABLE.items()
    )
    events = with_window_start(filter_by_dates(events, dates) if dates else events)
    event_date = utc_date("start").alias("event_date")
    counts = events.groupBy("kind", "start", "id").count().select("*", event_date)

    folder = get_job_folder(spark, "window_count_backfill", output_dir)
    table = SnapshotTable(folder, counts.schema, partition_by="event_date")
    table.replace(counts.hint("rebalance", "event_date"), partitions=dates or None)
    return table.read()
