"""Tests that jobs produce correct results after crashes and across incremental runs."""

from __future__ import annotations

import os
import time

import pytest

from streamgauge.functions.clock import DAY
from streamgauge.jobs import events, health, streams, tables, telemetry
from streamgauge.sources.schemas import EVENT_TABLES, SCHEMAS
from streamgauge.streaming.settings import StreamSettings
from tests.support.awkward import generate_edge_case_tables
from tests.support.compare import assert_matches_sql
from tests.support.faults import crash_at
from tests.support.tables import (
    add_rows,
    timestamp_at,
    make_event,
    make_report,
    collect_sorted,
)

STREAM_SETTINGS = StreamSettings(shuffle_partitions=2)


@pytest.mark.parametrize(
    ("job", "moment", "after"),
    [
        (streams.join_errors_to_logins, "result/commit=0", True),
        (streams.errors_without_login, "settled/commit=1", True),
        (telemetry.ingest_progress_lines, "quarantine/commit=0", False),
        (telemetry.state_growth_alerts, "counters/commit=0", False),
    ],
)
def test_stream_resumes_after_crash(
    spark, awkward_data, output_dir, job, moment, after
):
    with crash_at(moment, after=after):
        job(spark, awkward_data, output_dir, STREAM_SETTINGS)

    assert not spark.streams.active
    assert_matches_sql(
        job, spark, awkward_data, output_dir=output_dir, settings=STREAM_SETTINGS
    )


def arrives_after_restart(table_name: str, row: dict) -> bool:
    """Split events at an hour boundary, and telemetry regardless of ordering or duplicates."""
    if table_name in EVENT_TABLES:
        return row["arrived_at"] >= timestamp_at(hours=2)
    return table_name != "accounts" and row["position"] % 2 == 1


@pytest.mark.parametrize(
    "job",
    [
        streams.stream_passthrough,
        streams.enrich_login_stream,
        streams.window_count_complete,
        streams.recent_window_counts,
        streams.tier_error_rates,
        streams.join_errors_to_logins,
        streams.errors_without_login,
        telemetry.ingest_progress_lines,
        telemetry.latest_query_status,
        telemetry.progress_minute_rollup,
        telemetry.state_growth_alerts,
        tables.consolidate_events,
        tables.compact_event_files,
        events.late_correction_merge,
        health.health_scorecard,
    ],
)
def test_second_run_processes_new_rows(spark, data_dir, output_dir, job):
    def write_input(after_restart: bool) -> None:
        for name, rows in generate_edge_case_tables(seed=2).items():
            numbered = (
                row | {"position": position} for position, row in enumerate(rows)
            )
            add_rows(
                data_dir,
                **{
                    name: [
                        r
                        for r in numbered
                        if arrives_after_restart(name, r) == after_restart
                    ]
                },
            )

    write_input(after_restart=False)
    job(spark, str(data_dir), output_dir)
    write_input(after_restart=True)

    assert_matches_sql(job, spark, data_dir, output_dir=output_dir)


def test_alert_counters_persist_across_runs(spark, data_dir, output_dir):
    sizes = [*range(6), 5, None, *range(6, 14), 2, *range(3, 13)]
    reports = [
        make_report("growing", batch_id, size) for batch_id, size in enumerate(sizes)
    ]
    reports += [make_report("delayed", batch_id, batch_id) for batch_id in range(11)]

    # Each input batch overlaps the end of the previous one. The second ends on a drop in state size.
    for input_batch in (reports[:9], reports[4:17], reports[11:]):
        data = add_rows(data_dir, stream_progress=reversed(input_batch))
        alerts_df = telemetry.state_growth_alerts(spark, data, output_dir)

    assert collect_sorted(alerts_df.drop("ts")) == [
        ("delayed", 10, 10),
        ("growing", 12, 10),
        ("growing", 26, 12),
    ]


@pytest.mark.parametrize("job", [streams.stream_passthrough])
def test_rerun_without_new_rows_is_idempotent(spark, awkward_data, output_dir, job):
    files = job(spark, awkward_data, output_dir).inputFiles()
    assert sorted(job(spark, awkward_data, output_dir).inputFiles()) == sorted(files)


def loaded_rows(spark, data, output_dir):
    tables.load_event_tables(spark, data, output_dir)
    return spark.read.parquet(f"{output_dir}/load_event_tables/input_table").drop(
        "commit"
    )


@pytest.mark.parametrize(
    ("job", "expected"),
    [
        (loaded_rows, [1, 2, 3, 4, 5, 6, 7]),
        (streams.stream_passthrough, [1, 2, 3, 4, 5, 6, 7]),
        (streams.join_errors_to_logins, [1, 2, 3, 4, 5, 6]),
    ],
)
def test_new_files_are_processed_regardless_of_mtime(
    spark, data_dir, output_dir, job, expected
):
    """Event 7 is dropped if the first run applied its watermark. Event 6's window stays open."""

    def write_events(*rows: dict, days_old: int = 0) -> None:
        existing_files = set(data_dir.glob("*/*"))
        mtime = time.time() - days_old * DAY.total_seconds()
        add_rows(
            data_dir, **{name: () if "late" in name else rows for name in EVENT_TABLES}
        )
        for file in set(data_dir.glob("*/*")) - existing_files:
            os.utime(file, (mtime, mtime))

    write_events(make_event(1, 20), make_event(2, 25))
    job(spark, str(data_dir), output_dir)
    write_events(make_event(3, 25))
    write_events(make_event(4, 22), make_event(7, 5))
    write_events(make_event(5, 26), make_event(6, 50), days_old=8)

    for _ in ("second run", "third run"):
        result_df = job(spark, str(data_dir), output_dir)
        assert [id for (id,) in collect_sorted(result_df.select("id"))] == expected


def test_late_report_raises_moves_or_retracts_alert(spark, data_dir, output_dir):
    runs = {f"late {batch_id}": (range(11), batch_id) for batch_id in range(11)}
    runs |= {
        "moved": (range(12), 5),
        "shrunk": ([0, 1, 2, 3, 4, 0, 6, 7, 8, 9, 10, 11], 5),
    }
    reports = [
        (make_report(run, batch_id, size), batch_id == late_batch_id)
        for run, (sizes, late_batch_id) in runs.items()
        for batch_id, size in enumerate(sizes)
    ]

    for late_flags in ({False}, {True}, {False, True}):
        data = add_rows(
            data_dir, stream_progress=[r for r, late in reports if late in late_flags]
        )
        alerts_df = telemetry.state_growth_alerts(spark, data, output_dir)

    assert collect_sorted(alerts_df.drop("ts")) == sorted(
        (run, 10, 10) for run in runs if run != "shrunk"
    )
    changelog_df = spark.read.parquet(f"{output_dir}/state_growth_alerts/alerts")
    assert collect_sorted(
        changelog_df.select("run_id", "batch_id", "change")
    ) == sorted(
        [(run, 10, 1) for run in runs if run != "shrunk"]
        + [(run, 11, change) for run in ("moved", "shrunk") for change in (1, -1)]
    )


@pytest.mark.parametrize(
    ("job", "table", "live_rows"),
    [
        (tables.compact_event_files, "", 6),
        (tables.consolidate_events, "events", 6),
        (events.window_count_backfill, "", 2),
        (events.late_correction_merge, "", 1),
        (health.health_scorecard, "", 1),
        (telemetry.merge_progress_reports, "", 3),
        (streams.window_count_complete, "result", 2),
        (streams.union_window_complete, "result", 2),
        (streams.tier_error_rates, "result", 2),
        (telemetry.progress_minute_rollup, "result", 1),
        (telemetry.latest_query_status, "result", 1),
    ],
)
def test_plain_parquet_read_returns_only_current_rows_after_three_runs(
    spark, data_dir, output_dir, job, table, live_rows
):
    add_rows(
        data_dir, **dict.fromkeys(SCHEMAS, ()) | {"stream_runs": [{"run_id": "run"}]}
    )
    for run in range(3):
        rows = [
            make_event(1, minute, 30 + run) | {"event_type": "error"}
            for minute in (0, 30)
        ]
        progress = [make_report("run", run)]
        data = add_rows(
            data_dir, input_table=rows, error_events=rows, stream_progress=progress
        )
        job(spark, data, output_dir)

    assert (
        spark.read.parquet(f"{output_dir}/{job.__name__}/{table}").count() == live_rows
    )
