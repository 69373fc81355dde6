"""Throughput and backlog metrics for streaming queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    isnotnull,
    lit,
    min_by,
    try_divide,
    when,
)

from streamgauge.functions.numbers import finite_or_null
from streamgauge.functions.progress import is_behind
from streamgauge.operators.ordered import RunningMax
from streamgauge.sources.tables import read_table
from streamgauge.sources.telemetry import BATCH_ORDER, deduplicate_reports


def compare_rates(progress: DataFrame) -> DataFrame:
    """Summarize volume and mean rates per run, and count batches that fell behind the input rate."""
    reports = deduplicate_reports(
        progress,
        "num_input_rows",
        "batch_duration_ms",
        "input_rows_per_second",
        "processed_rows_per_second",
    )
    total_rows = F.sum("num_input_rows")
    busy_ms = F.sum("batch_duration_ms")
    return reports.groupBy("run_id").agg(
        count("*").alias("batches"),
        total_rows.alias("input_rows"),
        busy_ms.alias("busy_ms"),
        try_divide(total_rows * 1000.0, busy_ms).alias("overall_rate"),
        avg(finite_or_null(col("input_rows_per_second"))).alias("mean_input_rate"),
        avg(finite_or_null(col("processed_rows_per_second"))).alias(
            "mean_processing_rate"
        ),
        count_if(is_behind()).alias("behind_batches"),
    )


def rate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each run's input rate with its processing rate."""
    return compare_rates(read_table(spark, data_dir, "stream_progress"))


def find_backlogs(progress: DataFrame, min_batches: int = 3) -> DataFrame:
    """Find episodes where a run fell behind for at least ``min_batches`` consecutive reports."""
    reports = deduplicate_reports(
        progress, "ts", "num_input_rows", "batch_duration_ms", behind=is_behind()
    )
    # Gaps and islands: key each episode by the last preceding batch that was not behind.
    healthy_batch_id = when(~col("behind"), col("batch_id"))
    episodes = (
        BATCH_ORDER.scan(reports, last_kept_up=RunningMax(healthy_batch_id))
        .filter("behind")
        .groupBy("run_id", "last_kept_up")
        .agg(
            F.min("batch_id").alias("first_batch_id"),
            F.max("batch_id").alias("last_batch_id"),
            count("*").alias("batches"),
            min_by("ts", "batch_id").alias("started_at"),
            F.sum("num_input_rows").alias("input_rows"),
            F.max("batch_duration_ms").alias("max_duration_ms"),
        )
        .filter(col("batches") >= min_batches)
    )
    latest_batches = progress.groupBy("run_id").agg(
        F.max("batch_id").alias("last_batch_id"), lit(True).alias("ongoing")
    )
    return episodes.join(latest_batches, ["run_id", "last_batch_id"], "left").select(
        *episodes.drop("last_kept_up").columns, isnotnull("ongoing").alias("ongoing")
    )


def backlog_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the episodes in which a stream received rows faster than it processed them."""
    return find_backlogs(read_table(spark, data_dir, "stream_progress"))
