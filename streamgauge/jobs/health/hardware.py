"""Streaming performance by instance type, for drivers and workers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, isnotnull, try_divide, when

from streamgauge.functions.numbers import sum_or_zero
from streamgauge.jobs.health.machines import BUSY_CPU_PCT
from streamgauge.sources.tables import read_table
from streamgauge.sources.telemetry import deduplicate_tasks, get_valid_readings

FULL_HEAP_SHARE = 0.8


def compare_instance_types(
    nodes: DataFrame, metrics: DataFrame, tasks: DataFrame
) -> DataFrame:
    """Summarize CPU, memory and task metrics per role and instance type, including null types.

    A node is short of CPU if most of its readings reach ``BUSY_CPU_PCT``, and short of memory if
    its peak heap usage reaches 80% of its memory. Readings and tasks are pre-aggregated per node
    before the join, so a dominant node or instance type does not cause data skew.
    """

    def get_reading(metric: str) -> Column:
        return when(col("metric") == metric, col("reading"))

    load_stats = (
        get_valid_readings(
            metrics.filter(col("metric").isin("cpu_pct", "heap_used_bytes"))
        )
        .groupBy("node_id")
        .agg(
            avg(get_reading("cpu_pct")).alias("mean_cpu"),
            (
                count_if(get_reading("cpu_pct") >= BUSY_CPU_PCT) * 2
                > count(get_reading("cpu_pct"))
            ).alias("busy"),
            F.max(get_reading("heap_used_bytes")).alias("peak_heap"),
        )
    )
    task_stats = (
        deduplicate_tasks(
            tasks, "node_id", "succeeded", "run_ms", "gc_ms", "spill_bytes"
        )
        .groupBy("node_id")
        .agg(
            count("*").alias("tasks"),
            count_if(~col("succeeded")).alias("failed"),
            count_if(col("spill_bytes") > 0).alias("spilled"),
            F.sum("gc_ms").alias("gc_ms"),
            F.sum(when(isnotnull("gc_ms"), col("run_ms"))).alias("measured_ms"),
        )
    )
    heap_share = try_divide("peak_heap", "memory_bytes")
    return (
        nodes.join(load_stats, "node_id", "left")
        .join(task_stats, "node_id", "left")
        .groupBy("node_role", "instance_type")
        .agg(
            count("*").alias("nodes"),
            avg("mean_cpu").alias("mean_cpu"),
            count_if("busy").alias("short_of_cpu"),
            F.max(heap_share).alias("peak_heap_share"),
            count_if(heap_share >= FULL_HEAP_SHARE).alias("short_of_memory"),
            sum_or_zero("tasks").alias("tasks"),
            try_divide(F.sum("failed"), F.sum("tasks")).alias("failed_share"),
            try_divide(F.sum("spilled"), F.sum("tasks")).alias("spilling_share"),
            try_divide(F.sum("gc_ms"), F.sum("measured_ms")).alias("gc_share"),
        )
    )


def instance_type_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which driver and worker instance types are under CPU or memory pressure."""
    tables = ("cluster_nodes", "node_metrics", "task_metrics")
    return compare_instance_types(
        *(read_table(spark, data_dir, name) for name in tables)
    )
