"""Trigger interval checks: too short an interval causes wasted polling and batch overruns."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull, struct, when

from streamgauge.functions.clock import MILLISECOND, MINUTE, to_micros, micros_between
from streamgauge.functions.numbers import sum_or_zero
from streamgauge.functions.progress import batch_end
from streamgauge.operators.lookup import lookup_join
from streamgauge.operators.ordered import Previous, RunningMax
from streamgauge.operators.ranks import percentile, with_ranks
from streamgauge.sources.tables import read_table
from streamgauge.sources.telemetry import (
    BATCH_ORDER,
    TIME_ORDER,
    deduplicate_reports,
    with_run_columns,
)

DURATIONS_PER_CHUNK = 65_536


def measure_idle_triggers(progress: DataFrame, runs: DataFrame) -> DataFrame:
    """Compute the count, total duration and longest streak of idle triggers for each run."""
    reports = deduplicate_reports(
        progress, "batch_duration_ms", idle=col("num_input_rows") == 0
    )
    is_idle = col("idle")
    streaks = (
        BATCH_ORDER.scan(reports, last_busy=RunningMax(when(~is_idle, col("batch_id"))))
        .groupBy("run_id", "last_busy")
        .agg(
            count("*").alias("batches"),
            count_if(is_idle).alias("idle_batches"),
            F.sum(when(is_idle, col("batch_duration_ms"))).alias("idle_ms"),
        )
    )
    totals = streaks.groupBy("run_id").agg(
        F.sum("batches").alias("batches"),
        F.sum("idle_batches").alias("idle_batches"),
        (F.sum("idle_batches") / F.sum("batches")).alias("idle_share"),
        sum_or_zero("idle_ms").alias("idle_ms"),
        F.max("idle_batches").alias("longest_idle_streak"),
    )
    return runs.select("run_id", "trigger_ms").join(totals, "run_id", "right")


def idle_trigger_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many of each run's triggers found no new data, and the time spent on them."""
    return measure_idle_triggers(
        read_table(spark, data_dir, "stream_progress"),
        read_table(spark, data_dir, "stream_runs"),
    )


def measure_overruns(progress: DataFrame, runs: DataFrame) -> DataFrame:
    """Measure how often and by how much batches overran the trigger, per fixed-interval run."""
    fixed_interval_runs = runs.filter(col("trigger_ms") > 0).select(
        "run_id", "trigger_ms"
    )
    duration = col("batch_duration_ms")
    weight = col("weight")
    interval = col("trigger_ms")
    durations = (
        deduplicate_reports(progress, "batch_duration_ms")
        .groupBy("run_id", duration)
        .agg(count("*").alias("weight"))
    )
    with_interval = lookup_join(
        durations,
        fixed_interval_runs,
        "run_id",
        spread_by=[duration],
        how="inner",
        census=progress,
    )
    is_overrun = duration > interval
    return (
        with_ranks(with_interval, ["run_id"], "batch_duration_ms", DURATIONS_PER_CHUNK)
        .groupBy("run_id", interval)
        .agg(
            F.sum(weight).alias("batches"),
            sum_or_zero(when(is_overrun, weight)).alias("overruns"),
            sum_or_zero(when(is_overrun, (duration - interval) * weight)).alias(
                "overrun_ms"
            ),
            percentile("batch_duration_ms", 95).alias("p95_ms"),
            (F.sum(duration * weight) / (F.sum(weight) * interval)).alias(
                "utilization"
            ),
        )
    )


def trigger_overrun_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each run's batches finish within its fixed trigger interval."""
    return measure_overruns(
        read_table(spark, data_dir, "stream_progress"),
        read_table(spark, data_dir, "stream_runs"),
    )


def find_progress_gaps(
    progress: DataFrame,
    runs: DataFrame,
    min_gap: timedelta = MINUTE,
    min_intervals: int = 3,
) -> DataFrame:
    """Find gaps between reports exceeding both ``min_gap`` and ``min_intervals`` trigger intervals."""
    reports = deduplicate_reports(progress, "ts", end=batch_end())
    gap_us = micros_between("gap_start", "gap_end")
    gaps = (
        TIME_ORDER.scan(
            reports, census=progress, before=Previous(struct("batch_id", "end"))
        )
        .select(
            "run_id",
            "before.batch_id",
            col("batch_id").alias("next_batch_id"),
            col("before.end").alias("gap_start"),
            col("ts").alias("gap_end"),
        )
        .filter(gap_us > to_micros(min_gap))
    )
    threshold_us = col("trigger_ms") * (min_intervals * to_micros(MILLISECOND))
    return (
        with_run_columns(gaps, runs.select("run_id", "trigger_ms"), progress)
        .filter(isnull("trigger_ms") | (gap_us > threshold_us))
        .drop("trigger_ms")
    )


def silent_run_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps where a stream reported no progress for much longer than its trigger interval."""
    return find_progress_gaps(
        read_table(spark, data_dir, "stream_progress"),
        read_table(spark, data_dir, "stream_runs"),
    )
