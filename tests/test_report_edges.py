"""Tests for thresholds, ties and nulls in health reports, using hand-computed expected values."""

from __future__ import annotations

import math

import pytest
from pytest import approx

from streamgauge.jobs import health
from streamgauge.sources.schemas import SCHEMAS
from tests.support.tables import add_rows, timestamp_at, make_report, collect_sorted


@pytest.fixture
def run_on(spark, data_dir):
    """Return a function that runs a job on the given rows, duplicating all reports and readings."""

    def run_job(job, reports=(), **tables):
        add_rows(
            data_dir,
            stream_progress=reports,
            node_metrics=tables.get("node_metrics", ()),
        )
        tables = dict.fromkeys(SCHEMAS, ()) | tables | {"stream_progress": reports}
        return collect_sorted(job(spark, add_rows(data_dir, **tables)))

    return run_job


def make_progress_reports(
    run_id: str, column: str, values: list, **overrides: object
) -> list[dict]:
    """Build one progress report per value, with non-consecutive batch ids (0, 2, 4, ...)."""
    return [
        make_report(run_id, 2 * i, **{column: value}, **overrides)
        for i, value in enumerate(values)
    ]


def make_metric_readings(
    metric: str, values: list, step_minutes: int, is_counter: bool = False
) -> list[dict]:
    base_row = {"node_id": 1, "metric": metric, "is_counter": is_counter}
    return [
        base_row
        | {"sampled_at": timestamp_at(minutes=step_minutes * i), "reading": value}
        for i, value in enumerate(values)
    ]


def test_stall_requires_five_non_idle_reports_with_same_watermark(run_on):
    counts = {"b": 0, "c": 0, "a": None, None: 0, "busy": 10}
    sources = [
        {"description": name, "num_input_rows": count} for name, count in counts.items()
    ]
    reports = make_progress_reports(
        "run", "event_time", [{"watermark": w} for w in "AAAABBBBBA"], sources=sources
    )
    idle_report = make_report("run", 9, num_input_rows=0, event_time={"watermark": "C"})

    stalls = run_on(
        health.watermark_stalls, [*reports, idle_report, make_report("run", 11)]
    )

    assert stalls == [("run", 8, 16, 5, "B", 50, "b")]


def test_watermark_lag_requires_both_timestamps_to_be_valid(run_on):
    def format_ts(seconds: float) -> str:
        return f"2024-11-03T02:00:{seconds:06.3f}Z"

    times = [
        {"watermark": "1970-01-01T00:00:00.000Z", "max": format_ts(9)},
        {"watermark": format_ts(1), "max": format_ts(4.5)},
        {"watermark": format_ts(5), "max": format_ts(4.5)},
        {"watermark": format_ts(3), "max": "soon"},
        {"watermark": "2023-02-29T00:00:00.000Z"},
    ]
    operators = [{"num_rows_dropped_by_watermark": count} for count in (2, None)]
    reports = make_progress_reports("a", "event_time", times, state_operators=operators)

    assert run_on(
        health.watermark_lag_report,
        reports + make_progress_reports("b", "event_time", times[3:]),
    ) == [
        ("a", 3, timestamp_at(seconds=3), 1500, 3500, 6),
        ("b", 1, timestamp_at(seconds=3), None, None, 0),
    ]


def test_equal_or_non_finite_rate_ends_backlog_episode(run_on):
    rates = [2, 2, 1, 2, 2, 2, math.nan, 2, 2, math.inf, 2, 2, 2, 2]
    reports = make_progress_reports(
        "run", "input_rows_per_second", rates, processed_rows_per_second=1
    )

    assert run_on(health.backlog_episodes, reports) == [
        ("run", 6, 10, 3, timestamp_at(seconds=120), 30, 100, False),
        ("run", 20, 26, 4, timestamp_at(seconds=400), 40, 100, True),
    ]


def test_missing_batch_ids_do_not_break_an_idle_streak(run_on):
    reports = make_progress_reports(
        "known", "num_input_rows", [0, 0, 5, 0, 0, 0, 1, 0]
    ) + [make_report("unknown", 0)]
    runs = [{"run_id": "known", "trigger_ms": 5000}, {"run_id": "silent"}]

    assert run_on(health.idle_trigger_report, reports, stream_runs=runs) == [
        ("known", 5000, 8, 6, 0.75, 600, 3),
        ("unknown", None, 1, 0, 0, 0, 0),
    ]


def test_batch_duration_equal_to_trigger_interval_is_not_an_overrun(run_on):
    triggers = {"timed": 100, "exact": 100, "zero": 0, "untimed": None}
    reports = make_progress_reports(
        "timed", "batch_duration_ms", [50] * 17 + [100, 101, 149]
    )
    reports += [make_report(run, 0) for run in ("exact", "zero", "untimed")]
    runs = [{"run_id": run, "trigger_ms": ms} for run, ms in triggers.items()]

    assert run_on(health.trigger_overrun_report, reports, stream_runs=runs) == [
        ("exact", 100, 1, 0, 0, 100, 1),
        ("timed", 100, 20, 2, 50, 101, approx(0.6)),
    ]


def test_gap_must_exceed_one_minute_and_three_trigger_intervals(run_on):
    starts = [
        timestamp_at(),
        timestamp_at(seconds=60.1),
        timestamp_at(seconds=120.200001),
        timestamp_at(seconds=210.300002),
    ]
    reports = make_progress_reports("slow", "ts", starts) + make_progress_reports(
        "unknown", "ts", starts
    )
    runs = [{"run_id": "slow", "trigger_ms": 30_000}]

    assert run_on(health.silent_run_gaps, reports, stream_runs=runs) == [
        ("slow", 4, 6, timestamp_at(seconds=120.300001), starts[3]),
        ("unknown", 2, 4, timestamp_at(seconds=60.2), starts[2]),
        ("unknown", 4, 6, timestamp_at(seconds=120.300001), starts[3]),
    ]


def test_restart_report_handles_ties_overlaps_and_runs_without_progress(run_on):
    starts = [("b", 0, "stopped"), ("a", 0, "failed"), ("c", 5, None), ("d", 6, None)]
    runs = [
        {
            "run_id": run,
            "query_id": "q",
            "started_at": timestamp_at(minutes=minute),
            "outcome": outcome,
        }
        for run, minute, outcome in starts
    ]
    batches = {"a": [0, 1, 2], "b": [1, 2, 3], "d": [30]}
    reports = [
        make_report(run, batch_id) for run, ids in batches.items() for batch_id in ids
    ]

    assert run_on(health.restart_report, reports, stream_runs=runs) == [
        ("b", "q", 1, "a", "failed", timestamp_at(seconds=40.1), -20_100_000, 2),
        ("c", "q", 2, "b", "stopped", timestamp_at(seconds=60.1), None, 0),
        ("d", "q", 3, "c", None, timestamp_at(minutes=5), 300_000_000, 0),
    ]


def test_latest_state_operator_metrics_may_be_null(run_on):
    first = {"operator_name": "count", "num_rows_total": 9, "memory_used_bytes": 5}
    last = {"memory_used_bytes": 4, "num_rows_removed": 2}
    operators = [[first | {"num_rows_removed": 1}, None, first], [last], [None], None]

    assert run_on(
        health.state_report, make_progress_reports("run", "state_operators", operators)
    ) == [
        ("run", 1, None, 2, None, 4, 9, 5, 3, None),
        ("run", 3, "count", 1, 9, 5, 9, 5, None, None),
    ]


def test_tied_phases_are_ranked_by_name_in_byte_order(run_on):
    phases = [
        {"add": 1, "Wal": 4, "triggerExecution": 99},
        {"add": 3, "Wal": None, "get": 2},
        None,
    ]
    reports = make_progress_reports(
        "run", "duration_ms", phases
    ) + make_progress_reports("zero", "duration_ms", [{"add": 0}])

    assert run_on(health.batch_phase_report, reports) == [
        ("run", "Wal", 1, 4, 4, 0.4, 1),
        ("run", "add", 2, 4, 3, 0.4, 2),
        ("run", "get", 1, 2, 2, 0.2, 3),
        ("zero", "add", 1, 0, 0, None, 1),
    ]


def test_outlier_must_exceed_six_mads_and_requires_ten_non_idle_batches(run_on):
    durations = {
        "steady": [100] * 8 + [106, 107],
        "varied": [80, 90, 90, 95, 100, 110, 110, 120, 160, 161],
        "young": [100] * 8 + [900],
    }
    reports = [
        row
        for run, ms in durations.items()
        for row in make_progress_reports(run, "batch_duration_ms", ms)
    ]
    idle_reports = [
        make_report(run, 99, num_input_rows=0, batch_duration_ms=999)
        for run in durations
    ]

    assert run_on(health.batch_duration_outliers, reports + idle_reports) == [
        ("steady", 18, 107, 100, 1),
        ("varied", 18, 161, 100, 10),
    ]


def test_scorecard_just_below_and_just_above_every_threshold(run_on):
    def make_run_reports(run_id: str, excess: int) -> list[dict]:
        return [
            make_report(
                run_id,
                n,
                num_input_rows=int(n >= 10 + excess),
                batch_duration_ms=100 + (n < 2 + excess),
                state_operators=[
                    {
                        "num_rows_total": min(n, 9 + excess),
                        "num_rows_dropped_by_watermark": excess,
                    }
                ],
            )
            for n in range(20)
        ]

    runs = [{"run_id": run, "trigger_ms": 100} for run in ("above", "below", "silent")]
    tasks = [
        {"run_id": "above", "spill_bytes": 1},
        {"run_id": "below", "spill_bytes": 0},
    ]
    reports = make_run_reports("above", 1) + make_run_reports("below", 0)

    assert run_on(
        health.health_scorecard, reports, stream_runs=runs, task_metrics=tasks
    ) == [
        ("above", None, 20, *[True] * 5, 5),
        ("below", None, 20, *[False] * 5, 0),
        ("silent", None, 0, *[False] * 5, 0),
    ]


def test_null_setting_is_distinguished_from_rollup_subtotal(run_on):
    runs = [
        {
            "run_id": "a",
            "output_mode": "append",
            "watermark_delay": "",
            "state_store": None,
        },
        {"run_id": "b", "output_mode": "append", "state_store": "rocksdb"},
    ]
    operators = [{"num_rows_total": 4, "memory_used_bytes": 10}, {"num_rows_total": 3}]
    reports = [
        make_report("a", 0, state_operators=operators),
        make_report("unknown", 0, 99),
    ]
    reports += make_progress_reports("b", "batch_duration_ms", [200, 300])

    assert run_on(health.settings_comparison, reports, stream_runs=runs) == [
        (0, None, None, None, 2, 3, 200, 7, 2.5),
        (1, "append", None, None, 2, 3, 200, 7, 2.5),
        (2, "append", False, None, 1, 2, 250, None, None),
        (2, "append", True, None, 1, 1, 100, 7, 2.5),
        (3, "append", False, "rocksdb", 1, 2, 250, None, None),
        (3, "append", True, None, 1, 1, 100, 7, 2.5),
    ]


def test_metric_growth_requires_last_third_entirely_above_first_third(run_on):
    metrics = [
        *make_metric_readings("leak", [0, 1, 2, 3, 4, 5, math.nan], 30),
        *make_metric_readings("touching", [0, 1, 0, 0, 1, 7], 60),
        *make_metric_readings("flat", [3] * 6, 60),
        *make_metric_readings("few", [0, 1, 2, 3, 4, None], 60),
        *make_metric_readings("counter", [0, 1, 2, 3, 4, 5], 60, is_counter=True),
    ]

    assert run_on(health.resource_growth, node_metrics=metrics) == [
        (1, "flat", 6, 3, 3, 0, False),
        (1, "leak", 6, 0, 5, approx(2), True),
        (1, "touching", 6, 0, 7, approx(1), False),
    ]


def test_counter_deltas_span_hour_boundaries_and_handle_resets(run_on):
    metrics = [
        *make_metric_readings("cpu_pct", [10, 30, math.inf], 30),
        *make_metric_readings("heap_used_bytes", [50, 25, 100], 30),
        *make_metric_readings(
            "net_in_bytes", [100, 150, 170, 5, None, 5], 30, is_counter=True
        ),
        *make_metric_readings("gc_time_ms", [7], 30, is_counter=True),
    ]
    nodes = [{"node_id": 1, "memory_bytes": 200}]

    assert run_on(
        health.node_load_heatmap, node_metrics=metrics, cluster_nodes=nodes
    ) == [
        (1, timestamp_at(), 20, 0.25, 50, None),
        (1, timestamp_at(hours=1), None, 0.5, 25, None),
        (1, timestamp_at(hours=2), None, None, 0, None),
    ]
