"""Recover late events dropped by a watermarked count and use them to correct its results.

A streaming query only reports how many rows it dropped. These batch jobs identify the actual
rows, assuming that each micro-batch covers one arrival hour.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, isnotnull, when

from streamgauge.functions.clock import (
    HOUR,
    MILLISECOND,
    floor_timestamp,
    shift_timestamp,
    utc_date,
)
from streamgauge.functions.numbers import sum_or_zero
from streamgauge.operators.lookup import lookup_join
from streamgauge.operators.windows import WATERMARK_DELAY, with_window_start, window_end
from streamgauge.sources.schemas import ERROR_TABLES
from streamgauge.sources.stored import SnapshotTable
from streamgauge.sources.tables import read_tables
from streamgauge.sources.workspace import get_job_folder, materialize


def batch_watermarks(events: DataFrame) -> DataFrame:
    """Return the max event time (``newest``) and late-event ``watermark`` per ``batch_hour``.

    Late events are filtered by the watermark the previous batch started with, so it excludes
    events from the current and previous batches. Spark stores it with millisecond precision.
    """
    hourly_batches = events.groupBy(_batch_hour()).agg(
        F.max("event_time").alias("newest")
    )
    # An unpartitioned window is safe: one row per hour (8,760 a year), regardless of event volume.
    window_spec = Window.orderBy("batch_hour").rowsBetween(
        Window.unboundedPreceding, -2
    )
    max_event_time = F.max("newest").over(window_spec)
    return hourly_batches.withColumn(
        "watermark",
        floor_timestamp(shift_timestamp(max_event_time, -WATERMARK_DELAY), MILLISECOND),
    )


def with_drop_status(events: DataFrame, watermarks: DataFrame) -> DataFrame:
    """Add ``batch_hour``, ``watermark`` and a ``dropped`` flag, excluding events with no window.

    Requires an ``origin`` column, used to spread even identical rows across tasks to avoid skew.
    """
    joined_df = lookup_join(
        with_window_start(events).select("*", _batch_hour()),
        watermarks.select("batch_hour", "watermark"),
        "batch_hour",
        spread_by=["origin"],
        how="inner",
    )
    is_dropped = isnotnull("watermark") & (window_end("start") <= col("watermark"))
    return joined_df.withColumn("dropped", is_dropped)


def late_dropped_groups(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save the error events dropped by the watermark and report dropped row counts per group."""
    errors = read_tables(spark, data_dir, ERROR_TABLES)
    flagged_df = with_drop_status(errors, materialize(batch_watermarks(errors)))
    dropped_df = (
        flagged_df.filter("dropped")
        .select(*errors.columns, "batch_hour", "watermark")
        .drop("origin")
    )

    table = SnapshotTable(
        get_job_folder(spark, "late_dropped_groups", output_dir), dropped_df.schema
    )
    table.replace(dropped_df)
    return (
        with_window_start(table.read())
        .groupBy("batch_hour", "start", "id")
        .agg(
            count("*").alias("dropped_rows"),
            count_if(col("table_name") == "late_error_events").alias("from_late_table"),
            F.max("watermark").alias("watermark"),
        )
    )


def apply_corrections(stored: DataFrame, corrections: DataFrame) -> DataFrame:
    """Set each corrected group's ``count`` to its ``published_count`` plus its ``dropped_rows``.

    This is idempotent: ``published_count`` is preserved and the corrected count is always
    recomputed from it, so reapplying the same corrections has no effect.
    """
    published_count = sum_or_zero("published_count")
    return (
        stored.unionByName(corrections, allowMissingColumns=True)
        .groupBy("event_date", "start", "id")
        .agg(
            published_count.alias("published_count"),
            coalesce(published_count + F.sum("dropped_rows"), F.sum("count")).alias(
                "count"
            ),
        )
    )


def late_correction_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Reproduce the stream's error counts for closed windows, then upsert late-event corrections.

    Returns each group's published and corrected counts, and the merge action: inserted, updated
    or unchanged.
    """
    errors = read_tables(spark, data_dir, ERROR_TABLES)
    watermarks = materialize(batch_watermarks(errors))
    final_watermark = watermarks.agg(
        shift_timestamp(F.max("newest"), -WATERMARK_DELAY)
    ).scalar()
    closed_window_events = with_drop_status(errors, watermarks).filter(
        window_end("start") <= final_watermark
    )
    is_dropped = col("dropped")
    group_counts = materialize(
        closed_window_events.groupBy(
            utc_date("start").alias("event_date"), "start", "id"
        ).agg(
            count_if(~is_dropped).alias("published_count"),
            count_if(is_dropped).alias("dropped_rows"),
        )
    )

    published_df = group_counts.filter(col("published_count") > 0).drop("dropped_rows")
    corrections = group_counts.filter(col("dropped_rows") > 0).drop("published_count")
    published_df = published_df.withColumn("count", col("published_count"))
    folder = get_job_folder(spark, "late_correction_merge", output_dir)
    table = SnapshotTable(folder, published_df.schema, partition_by="event_date")
    table.replace(published_df.hint("rebalance", "event_date"))
    table.merge(corrections, apply_corrections)

    action = (
        when(col("published_count") == 0, "inserted")
        .when(col("published_count") == col("count"), "unchanged")
        .otherwise("updated")
    )
    return table.read().select(
        "start", "id", "published_count", "count", action.alias("action")
    )


def _batch_hour() -> Column:
    return floor_timestamp("arrived_at", HOUR).alias("batch_hour")
