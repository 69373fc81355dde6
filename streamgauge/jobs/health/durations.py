"""Batch duration reports and per-phase breakdowns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    col,
    count,
    desc,
    greatest,
    inline,
    lit,
    min_by,
    percentile_approx,
    row_number,
    struct,
    try_divide,
)

from streamgauge.functions.progress import longest_phase, phase_durations
from streamgauge.operators.lookup import lookup_join
from streamgauge.operators.ranks import median_durations, top_n_per_group
from streamgauge.sources.tables import read_table
from streamgauge.sources.telemetry import deduplicate_reports, with_run_columns
from streamgauge.sources.workspace import materialize

# Limits the rank error of percentile_approx to 1 in 1,000 batches.
QUANTILE_ACCURACY = 1_000


def break_down_phases(progress: DataFrame) -> DataFrame:
    """Aggregate duration per run and phase, with each phase's share and rank within the run."""
    phase_totals = (
        deduplicate_reports(progress, phases=phase_durations())
        .select("run_id", inline("phases").alias("phase", "ms"))
        .groupBy("run_id", "phase")
        .agg(
            count("*").alias("batches"),
            F.sum("ms").alias("total_ms"),
            F.max("ms").alias("max_ms"),
        )
    )
    run_window = Window.partitionBy("run_id")
    return phase_totals.withColumns(
        {
            "share": try_divide("total_ms", F.sum("total_ms").over(run_window)),
            "place": row_number().over(run_window.orderBy(desc("total_ms"), "phase")),
        }
    )


def batch_phase_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each run's batch time by phase to separate processing from trigger overhead."""
    return break_down_phases(read_table(spark, data_dir, "stream_progress"))


def find_slowest_batches(
    progress: DataFrame, tasks: DataFrame, top_n: int = 3
) -> DataFrame:
    """Return each query's slowest batches across all runs, with their longest phase and task."""
    reports = deduplicate_reports(
        progress, "query_id", "batch_duration_ms", main_phase=longest_phase()
    )
    slowest_first = [desc("batch_duration_ms"), "run_id", "batch_id"]
    slowest_tasks = tasks.groupBy("run_id", "batch_id").agg(
        min_by("task_id", struct(bitwise_not("run_ms"), "task_id")).alias(
            "slowest_task_id"
        ),
        F.max("run_ms").alias("slowest_task_ms"),
    )
    return (
        top_n_per_group(reports, ["query_id"], slowest_first, top_n)
        .join(slowest_tasks, ["run_id", "batch_id"], "left")
        .select(
            "query_id",
            "place",
            "run_id",
            "batch_id",
            "batch_duration_ms",
            "main_phase",
            "slowest_task_id",
            "slowest_task_ms",
        )
    )


def slowest_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each query's three slowest batches with their longest phase and task."""
    return find_slowest_batches(
        read_table(spark, data_dir, "stream_progress"),
        read_table(spark, data_dir, "task_metrics"),
    )


def find_outliers(
    progress: DataFrame, mad_threshold: int = 6, min_batches: int = 10
) -> DataFrame:
    """Return non-empty batches more than ``mad_threshold`` MADs above their run's median duration.

    The median absolute deviation (MAD) is used because it is robust to outliers, which would
    inflate a standard deviation.
    """
    reports = deduplicate_reports(
        progress.filter(col("num_input_rows") > 0), "batch_duration_ms"
    )
    duration = col("batch_duration_ms")
    deviation = duration - col("median_ms")
    total_weight = F.sum("weight")
    duration_counts = materialize(
        reports.groupBy("run_id", duration).agg(count("*").alias("weight"))
    )
    medians = materialize(
        median_durations(duration_counts, ["run_id"], "batch_duration_ms", "median_ms")
    )
    deviation_counts = (
        lookup_join(
            duration_counts, medians, "run_id", spread_by=[duration], how="inner"
        )
        .groupBy("run_id", "median_ms", F.abs(deviation).alias("ms"))
        .agg(total_weight.alias("weight"))
    )
    group_keys = ["run_id", "median_ms"]
    baselines = (
        median_durations(
            deviation_counts,
            group_keys,
            "ms",
            "spread_ms",
            total_weight.alias("batches"),
        )
        .withColumn("spread_ms", greatest("spread_ms", lit(1)))
        .filter(col("batches") >= min_batches)
        .drop("batches")
    )
    return with_run_columns(reports, baselines, progress, "inner").filter(
        deviation > col("spread_ms") * mad_threshold
    )


def batch_duration_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag batches that took far longer than is usual for their run."""
    return find_outliers(read_table(spark, data_dir, "stream_progress"))


def estimate_percentiles(progress: DataFrame) -> DataFrame:
    """Compute the approximate p50, p95 and p99 duration of non-empty batches per query name."""
    non_empty_batches = progress.filter(col("num_input_rows") > 0)
    quantiles = percentile_approx(
        "batch_duration_ms", [0.5, 0.95, 0.99], QUANTILE_ACCURACY
    )
    return (
        deduplicate_reports(non_empty_batches, "query_name", "batch_duration_ms")
        .groupBy("query_name")
        .agg(
            count("*").alias("batches"),
            quantiles[0].alias("p50_ms"),
            quantiles[1].alias("p95_ms"),
            quantiles[2].alias("p99_ms"),
            F.max("batch_duration_ms").alias("max_ms"),
        )
    )


def approx_duration_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail batch durations for each query name across all its runs."""
    return estimate_percentiles(read_table(spark, data_dir, "stream_progress"))
