"""Deduplicate telemetry tables, which contain duplicates due to at-least-once delivery.

Each function selects the required columns first to minimize shuffle size, and duplicates are
dropped map-side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from streamgauge.functions.clock import MINUTE
from streamgauge.functions.conditions import all_not_null
from streamgauge.functions.numbers import finite_or_null
from streamgauge.operators.lookup import lookup_join
from streamgauge.operators.ordered import Ordering

# A run has one report per batch id, so no task sorts more than this many of a run's reports.
BATCHES_PER_CHUNK = 65_536

BATCH_ORDER = Ordering(("run_id",), ("batch_id",), BATCHES_PER_CHUNK)
TIME_ORDER = Ordering(("run_id",), ("ts", "batch_id"), MINUTE)


def deduplicate_reports(
    progress: DataFrame, *columns: str, **derived: Column
) -> DataFrame:
    """Return one row per ``run_id`` and ``batch_id``, with the selected and derived columns."""
    derived_columns = (expr.alias(name) for name, expr in derived.items())
    # Filter null keys explicitly: joins infer this for only some consumers, breaking shuffle reuse.
    valid_reports = progress.filter(all_not_null("run_id", "batch_id"))
    return valid_reports.select(
        "run_id", "batch_id", *columns, *derived_columns
    ).distinct()


def with_run_columns(
    reports: DataFrame, per_run: DataFrame, progress: DataFrame, how: str = "left"
) -> DataFrame:
    """Join reports derived from ``progress`` to a lookup table with one row per run."""
    return lookup_join(
        reports, per_run, "run_id", spread_by=["batch_id"], how=how, census=progress
    )


def deduplicate_tasks(tasks: DataFrame, *columns: str) -> DataFrame:
    """Return one row per task attempt, with its ``run_id``, ``batch_id`` and the given columns."""
    return tasks.select("task_id", "run_id", "batch_id", *columns).distinct()


def get_valid_readings(metrics: DataFrame) -> DataFrame:
    """Return one row per node, metric and sample time, keeping only finite ``reading`` values."""
    valid_readings = metrics.filter(finite_or_null(col("reading")).isNotNull())
    return valid_readings.select(
        "node_id", "metric", "sampled_at", "reading"
    ).distinct()


def with_cluster_size(
    per_run: DataFrame, nodes: DataFrame, runs: DataFrame
) -> DataFrame:
    """Add the cluster's ``nodes``, ``cores`` and ``memory_bytes`` to rows derived from ``runs``."""
    cluster_sizes = nodes.groupBy("cluster_id").agg(
        count("*").alias("nodes"),
        F.sum("cores").alias("cores"),
        F.sum("memory_bytes").alias("memory_bytes"),
    )
    return lookup_join(
        per_run, cluster_sizes, "cluster_id", spread_by=["run_id"], census=runs
    )
