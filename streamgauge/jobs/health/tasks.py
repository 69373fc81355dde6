"""Task-level health checks common to all Spark jobs: skew, spill, small files and partitioning."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    col,
    count,
    count_distinct,
    count_if,
    isnotnull,
    try_divide,
    when,
)

from streamgauge.functions.conditions import all_not_null
from streamgauge.functions.numbers import ceil_div, sum_or_zero
from streamgauge.operators.lookup import lookup_join
from streamgauge.operators.ranks import median_durations
from streamgauge.sources.tables import read_table
from streamgauge.sources.telemetry import deduplicate_tasks, with_cluster_size
from streamgauge.sources.workspace import materialize
from streamgauge.streaming.settings import PARTITIONS_PER_NODE

STAGE_KEYS = ("run_id", "batch_id", "stage_no")

STRAGGLER_FACTOR = 3
SKEW_FACTOR = 2
HIGH_GC_SHARE = 0.25
SMALL_FILE_BYTES = 1024 * 1024
TARGET_FILE_BYTES = 128 * 1024 * 1024


def measure_stage_skew(tasks: DataFrame) -> DataFrame:
    """Measure empty tasks, input skew and stragglers per batch stage, using successful tasks."""
    durations = materialize(
        deduplicate_tasks(
            tasks.filter("succeeded"), "stage_no", "run_ms", "records_read"
        )
        .groupBy(*STAGE_KEYS, "run_ms")
        .agg(
            count("*").alias("weight"),
            count_if(col("records_read") == 0).alias("empty"),
            count("records_read").alias("measured"),
            F.sum("records_read").alias("records"),
            F.max("records_read").alias("max_records"),
        )
    )
    medians = median_durations(durations, STAGE_KEYS, "run_ms", "median_ms")
    mean_records = try_divide(F.sum("records"), F.sum("measured"))
    return (
        lookup_join(durations, medians, *STAGE_KEYS, spread_by=["run_ms"])
        .groupBy(*STAGE_KEYS)
        .agg(
            F.sum("weight").alias("tasks"),
            F.sum("empty").alias("empty_tasks"),
            F.max("max_records").alias("max_records"),
            try_divide(F.max("max_records"), mean_records).alias("skew"),
            F.max("median_ms").alias("median_ms"),
            sum_or_zero(when(_is_straggler("run_ms"), col("weight"))).alias(
                "stragglers"
            ),
        )
    )


def stage_skew_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report empty partitions, data skew and straggler tasks for every recorded stage."""
    return measure_stage_skew(read_table(spark, data_dir, "task_metrics"))


def explain_stragglers(tasks: DataFrame) -> DataFrame:
    """Count successful straggler tasks and their excess run time by node and likely cause.

    The first matching cause is used: ``skew`` for over twice the stage's mean input, ``spill``,
    ``garbage_collection`` for over a quarter of the task's run time, and otherwise ``machine``.
    """
    # Apply the filters the join would infer for one side up front, so both sides reuse one shuffle.
    succeeded = tasks.filter(col("succeeded") & all_not_null(*STAGE_KEYS, "run_ms"))
    attempts = deduplicate_tasks(
        succeeded,
        "stage_no",
        "node_id",
        "run_ms",
        "gc_ms",
        "records_read",
        "spill_bytes",
    )
    run_ms = col("run_ms")
    durations = attempts.groupBy(*STAGE_KEYS, run_ms).agg(
        count("*").alias("weight"),
        count("records_read").alias("measured"),
        F.sum("records_read").alias("records"),
    )
    extra_aggs = (
        try_divide(F.sum("records"), F.sum("measured")).alias("mean_records"),
        F.max(run_ms).alias("longest_ms"),
    )
    stages = median_durations(durations, STAGE_KEYS, "run_ms", "median_ms", *extra_aggs)
    straggler_stages = stages.filter(_is_straggler("longest_ms"))
    cause = (
        when(col("records_read") > col("mean_records") * SKEW_FACTOR, "skew")
        .when(col("spill_bytes") > 0, "spill")
        .when(col("gc_ms") > run_ms * HIGH_GC_SHARE, "garbage_collection")
        .otherwise("machine")
    )
    return (
        lookup_join(
            attempts,
            straggler_stages,
            *STAGE_KEYS,
            spread_by=["task_id"],
            how="inner",
            census=succeeded,
        )
        .filter(_is_straggler("run_ms"))
        .groupBy("node_id", cause.alias("cause"))
        .agg(
            count("*").alias("stragglers"),
            count_distinct("run_id").alias("runs"),
            F.sum(run_ms - col("median_ms")).alias("lost_ms"),
        )
    )


def straggler_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute straggler tasks to skew, spill, garbage collection or the node itself."""
    return explain_stragglers(read_table(spark, data_dir, "task_metrics"))


def summarize_task_costs(tasks: DataFrame) -> DataFrame:
    """Aggregate task time, failures, shuffle, spill and GC per run, across all task attempts."""
    attempts = deduplicate_tasks(
        tasks, "succeeded", "run_ms", "gc_ms", "shuffle_bytes", "spill_bytes"
    )
    spilling_batch_id = when(col("spill_bytes") > 0, col("batch_id"))
    measured_run_ms = when(isnotnull("gc_ms"), col("run_ms"))
    return attempts.groupBy("run_id").agg(
        count("*").alias("tasks"),
        count_if(~col("succeeded")).alias("failed_tasks"),
        F.sum("run_ms").alias("task_ms"),
        sum_or_zero("shuffle_bytes").alias("shuffle_bytes"),
        sum_or_zero("spill_bytes").alias("spill_bytes"),
        count_distinct(spilling_batch_id).alias("spilling_batches"),
        try_divide(F.sum("gc_ms"), F.sum(measured_run_ms)).alias("gc_share"),
    )


def spill_gc_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each run's shuffle, spill, garbage collection and failures from its task metrics."""
    return summarize_task_costs(read_table(spark, data_dir, "task_metrics"))


def count_small_files(tasks: DataFrame, runs: DataFrame) -> DataFrame:
    """Count output files, small files and files needed after compaction for each sink table."""
    file_size = col("output_bytes")
    per_run = (
        deduplicate_tasks(
            tasks.filter(col("succeeded") & (file_size > 0)), "output_bytes"
        )
        .groupBy("run_id")
        .agg(
            count("*").alias("files"),
            F.sum(file_size).alias("bytes"),
            count_if(file_size < SMALL_FILE_BYTES).alias("small_files"),
        )
    )
    return (
        per_run.join(runs.select("run_id", "sink_table").dropna(), "run_id")
        .groupBy("sink_table")
        .agg(
            count("*").alias("runs"),
            F.sum("files").alias("files"),
            F.sum("bytes").alias("total_bytes"),
            F.sum("small_files").alias("small_files"),
            (F.sum("small_files") / F.sum("files")).alias("small_share"),
            ceil_div(F.sum("bytes"), TARGET_FILE_BYTES).alias("files_needed"),
        )
    )


def small_file_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which sink tables accumulate small files from streaming writes."""
    return count_small_files(
        read_table(spark, data_dir, "task_metrics"),
        read_table(spark, data_dir, "stream_runs"),
    )


def recommend_partitions(
    progress: DataFrame, runs: DataFrame, nodes: DataFrame
) -> DataFrame:
    """Compare actual, configured and recommended shuffle partitions for each stateful run.

    The partition count is fixed when state is created, so later changes to the setting are ignored.
    """
    actual = col("in_use")
    recommended = col("nodes") * PARTITIONS_PER_NODE
    stateful_runs = (
        progress.groupBy("run_id")
        .agg(F.max(array_max("state_operators.num_shuffle_partitions")).alias("in_use"))
        .filter(actual.isNotNull())
        .join(runs.select("run_id", "cluster_id", "shuffle_partitions"), "run_id")
    )
    sizing_status = (
        when(recommended.isNull(), "unknown")
        .when(actual > recommended, "too_many")
        .when(actual < recommended, "too_few")
        .otherwise("fits")
    )
    return with_cluster_size(stateful_runs, nodes, runs).select(
        "run_id",
        actual,
        col("shuffle_partitions").alias("configured"),
        (actual != col("shuffle_partitions")).alias("setting_ignored"),
        recommended.alias("advised"),
        sizing_status.alias("verdict"),
    )


def shuffle_partition_advice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each stateful run's shuffle partitions against its config and a four-per-node target."""
    return recommend_partitions(
        read_table(spark, data_dir, "stream_progress"),
        read_table(spark, data_dir, "stream_runs"),
        read_table(spark, data_dir, "cluster_nodes"),
    )


def _is_straggler(duration_col: str) -> Column:
    return col(duration_col) > col("median_ms") * STRAGGLER_FACTOR
