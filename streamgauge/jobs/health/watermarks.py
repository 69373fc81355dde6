"""Watermark lag metrics and stall detection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_and,
    coalesce,
    col,
    count,
    count_if,
    lit,
    max_by,
    posexplode_outer,
    unix_millis,
    when,
)

from streamgauge.functions.numbers import sum_or_zero
from streamgauge.functions.progress import event_time_stat, sum_state_metric
from streamgauge.operators.ordered import StreakStart
from streamgauge.sources.tables import read_table
from streamgauge.sources.telemetry import BATCH_ORDER, deduplicate_reports


def measure_watermark_lag(progress: DataFrame) -> DataFrame:
    """Compute each watermarked run's latest watermark and its lag behind the max event time."""
    reports = deduplicate_reports(
        progress,
        watermark=event_time_stat("watermark"),
        newest=event_time_stat("max"),
        dropped=sum_state_metric("num_rows_dropped_by_watermark"),
    )
    lag_ms = unix_millis("newest") - unix_millis("watermark")
    return (
        reports.dropna(subset="watermark")
        .groupBy("run_id")
        .agg(
            count("*").alias("batches"),
            max_by("watermark", "batch_id").alias("last_watermark"),
            avg(lag_ms).alias("mean_lag_ms"),
            F.max(lag_ms).alias("max_lag_ms"),
            sum_or_zero("dropped").alias("dropped_rows"),
        )
    )


def watermark_lag_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each run's latest watermark, watermark lag and number of dropped late rows."""
    return measure_watermark_lag(read_table(spark, data_dir, "stream_progress"))


def find_stalls(progress: DataFrame, min_batches: int = 5) -> DataFrame:
    """Find streaks of non-empty batches during which a run's watermark did not advance.

    With multiple sources the watermark follows the slowest one, so the likely cause is a source
    with no input for the whole stall. It is reported as ``silent_source``.
    """
    reports = deduplicate_reports(
        progress.filter(col("num_input_rows") > 0),
        "num_input_rows",
        "sources",
        watermark=col("event_time")["watermark"],
    ).dropna(subset="watermark")
    with_streaks = BATCH_ORDER.scan(
        reports, first_batch_id=StreakStart(col("watermark"), col("batch_id"))
    )

    # Each report explodes into one row per source; count only the first to avoid double counting.
    is_first_row = coalesce("index", lit(0)) == 0
    stall_keys = ["run_id", "first_batch_id", "watermark"]
    by_source = (
        with_streaks.select("*", posexplode_outer("sources").alias("index", "source"))
        .groupBy(*stall_keys, "source.description")
        .agg(
            F.max("batch_id").alias("last_batch_id"),
            count_if(is_first_row).alias("batches"),
            F.sum(when(is_first_row, col("num_input_rows"))).alias("input_rows"),
            bool_and(col("source.num_input_rows") == 0).alias("silent"),
        )
    )
    return (
        by_source.groupBy(*stall_keys)
        .agg(
            F.max("last_batch_id").alias("last_batch_id"),
            F.sum("batches").alias("batches"),
            F.sum("input_rows").alias("input_rows"),
            F.min(when(col("silent"), col("description"))).alias("silent_source"),
        )
        .filter(col("batches") >= min_batches)
        .select(
            "run_id",
            "first_batch_id",
            "last_batch_id",
            "batches",
            "watermark",
            "input_rows",
            "silent_source",
        )
    )


def watermark_stalls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find watermarks that stalled while rows were still arriving, and identify any idle source."""
    return find_stalls(read_table(spark, data_dir, "stream_progress"))
