"""Tests for the health reports, using telemetry small enough to verify by hand."""

from __future__ import annotations

import pytest

from streamgauge.jobs.health.hardware import compare_instance_types
from streamgauge.jobs.health.machines import measure_batch_concurrency
from streamgauge.jobs.health.state import forecast_exhaustion, measure_state_growth
from streamgauge.jobs.health.tasks import explain_stragglers
from tests.support.tables import timestamp_at, create_df, make_report, collect_sorted


def task(task_id: int, **columns: object) -> dict:
    defaults = {
        "run_id": "run",
        "batch_id": 0,
        "stage_no": 1,
        "succeeded": True,
        "node_id": 1,
    }
    return defaults | {"task_id": task_id, "run_ms": 100, "records_read": 10} | columns


def test_state_is_flagged_as_growing_only_if_it_never_shrinks(spark):
    sizes_by_run = {
        "leaking": range(11),
        "young": range(10),
        "released": [*range(20), 3],
        "none": [None],
    }
    rows = [
        make_report(run_id, batch_id, size)
        for run_id, sizes in sizes_by_run.items()
        for batch_id, size in enumerate(sizes)
    ]

    growth_df = measure_state_growth(create_df(spark, "stream_progress", rows * 2))
    assert collect_sorted(growth_df.select("run_id", "rises", "falls", "growing")) == [
        ("leaking", 10, 0, True),
        ("released", 19, 1, False),
        ("young", 9, 0, False),
    ]


def test_forecast_extrapolates_linearly_to_cluster_memory_limit(spark):
    reports = [
        make_report(
            "run",
            hour,
            ts=timestamp_at(hours=hour),
            state_operators=[{"memory_used_bytes": 100 * hour}],
        )
        for hour in range(5)
    ]
    nodes = [{"cluster_id": 1, "memory_bytes": size} for size in (600, 400, None)]

    forecast_df = forecast_exhaustion(
        create_df(spark, "stream_progress", reports),
        create_df(spark, "stream_runs", [{"run_id": "run", "cluster_id": 1}]),
        create_df(spark, "cluster_nodes", nodes),
    )
    assert collect_sorted(forecast_df) == [
        ("run", 400, pytest.approx(100), 1000, pytest.approx(6))
    ]


def test_adjacent_batches_are_not_concurrent(spark):
    intervals = [(0, 2), (2, 4), (3, 5), (9, 9)]
    reports = [
        make_report(
            "run",
            batch_id,
            ts=timestamp_at(seconds=start),
            batch_duration_ms=1000 * (end - start),
        )
        for batch_id, (start, end) in enumerate(intervals)
    ]
    runs_df = create_df(spark, "stream_runs", [{"run_id": "run", "cluster_id": 7}])

    overlap_df = measure_batch_concurrency(
        create_df(spark, "stream_progress", reports), runs_df
    )
    assert collect_sorted(overlap_df) == [
        (7, 3, 2, timestamp_at(seconds=3), 5_000_000, 1_000_000)
    ]


def test_stragglers_are_classified_by_first_matching_cause(spark):
    slow_tasks = [
        task(20, run_ms=400, records_read=500, spill_bytes=1),
        task(21, run_ms=500, spill_bytes=1, gc_ms=400),
        task(22, run_ms=600, gc_ms=151),
        task(23, run_ms=600, gc_ms=150, node_id=2),
        task(24, run_ms=700, records_read=None, node_id=2),
        task(25, run_ms=300),
        task(26, run_ms=900, succeeded=False),
    ]
    tasks_df = create_df(
        spark, "task_metrics", [*map(task, range(20)), *slow_tasks, *slow_tasks]
    )

    assert collect_sorted(explain_stragglers(tasks_df)) == [
        (1, "garbage_collection", 1, 1, 500),
        (1, "skew", 1, 1, 300),
        (1, "spill", 1, 1, 400),
        (2, "machine", 2, 1, 1100),
    ]


def test_counts_cpu_and_memory_constrained_nodes_by_instance_type(spark):
    nodes = [
        {
            "node_id": node_id,
            "node_role": "worker",
            "instance_type": instance_type,
            "memory_bytes": 100,
        }
        for node_id, instance_type in enumerate(["small", "small", None])
    ]
    readings = {
        (0, "cpu_pct"): [80.0, 90.0, 10.0],
        (1, "cpu_pct"): [90.0, 10.0, float("nan")],
        (1, "heap_used_bytes"): [80.0, 20.0],
    }
    metrics = [
        {
            "node_id": node_id,
            "metric": metric,
            "sampled_at": timestamp_at(minutes=minute),
            "reading": value,
        }
        for (node_id, metric), values in readings.items()
        for minute, value in enumerate(values)
    ]

    instance_types_df = compare_instance_types(
        create_df(spark, "cluster_nodes", nodes),
        create_df(spark, "node_metrics", metrics),
        create_df(spark, "task_metrics", [task(1)]),
    )
    stats_df = instance_types_df.select(
        "instance_type", "mean_cpu", "short_of_cpu", "short_of_memory", "tasks"
    )
    assert collect_sorted(stats_df) == [(None, None, 0, 0, 0), ("small", 55.0, 1, 1, 1)]
