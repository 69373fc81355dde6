"""Aggregate metrics for a bounded streaming run, computed from its progress reports."""

from __future__ import annotations

from contextlib import AbstractContextManager
from dataclasses import dataclass

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from streamgauge.session import conf_overrides

_METRICS_CONF = {
    # By default, a query retains only its most recent progress reports.
    "spark.sql.streaming.numRecentProgressUpdates": str(2**31 - 1),
    # Rows skipped by filter pushdown are not counted as input.
    "spark.sql.parquet.filterPushdown": "false",
}


@dataclass(frozen=True)
class RunTotals:
    batches: int
    input_rows: int
    busy_ms: int
    state_keys: int
    peak_state_keys: int
    peak_state_bytes: int
    dropped_groups: int


def full_progress_metrics(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily enable the full progress reporting required by :func:`compute_run_totals`."""
    return conf_overrides(spark, _METRICS_CONF)


def compute_run_totals(query: StreamingQuery) -> RunTotals:
    """Aggregate a finished run's metrics. For unbounded streams, log progress with a listener."""
    batches = [
        report for report in query.recentProgress if "addBatch" in report.durationMs
    ]

    def sum_per_batch(metric: str) -> list[int]:
        return [
            sum(op[metric] for op in batch.stateOperators) for batch in batches
        ] or [0]

    return RunTotals(
        batches=len(batches),
        input_rows=sum(batch.numInputRows for batch in batches),
        busy_ms=sum(batch.batchDuration for batch in batches),
        state_keys=sum_per_batch("numRowsTotal")[-1],
        peak_state_keys=max(sum_per_batch("numRowsTotal")),
        peak_state_bytes=max(sum_per_batch("memoryUsedBytes")),
        dropped_groups=sum(sum_per_batch("numRowsDroppedByWatermark")),
    )
