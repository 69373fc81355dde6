"""Tests for a concurrent writer and follower, and for health reports on the recorded telemetry."""

from __future__ import annotations

import logging
import time
from concurrent.futures import ThreadPoolExecutor, wait
from contextlib import contextmanager
from dataclasses import replace
from datetime import timedelta
from functools import partial
from pathlib import Path
from statistics import linear_regression

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import raise_error

from streamgauge.functions.clock import HOUR
from streamgauge.jobs import health, tables, telemetry
from streamgauge.jobs.streams.standard import STANDARD_STREAMS
from streamgauge.live.follower import follow
from streamgauge.live.writer import append_to_folder, populate_user_schema
from streamgauge.operators.windows import count_per_window
from streamgauge.sources import catalog
from streamgauge.sources.generator import synthetic_stream
from streamgauge.sources.schemas import ERROR_TABLES, EVENT_TYPE_BY_TABLE
from streamgauge.sources.tables import (
    MissingTableError,
    read_table,
    stream_table,
    union_all,
)
from streamgauge.streaming.runner import wait_until
from streamgauge.streaming.settings import StreamSettings
from tests.support.tables import (
    add_rows,
    timestamp_at,
    make_event,
    records,
    collect_sorted,
)

SHORT_INTERVAL = timedelta(milliseconds=100)
STREAM_SETTINGS = StreamSettings(shuffle_partitions=2)


@contextmanager
def following(name, source, folder, **options):
    """Run a standard stream in the background; on exit, process available input and stop it."""
    query_manager = folder.spark.streams
    with ThreadPoolExecutor() as pool:
        future = pool.submit(
            follow, STANDARD_STREAMS[name], source, folder, STREAM_SETTINGS, **options
        )
        while not (query_manager.active or future.done()):
            wait([future], timeout=0.05)
        try:
            yield
            for query in query_manager.active:
                query.processAllAvailable()
        finally:
            for query in query_manager.active:
                query.stop()
        future.result()


def test_follower_processes_all_inserts_and_records_telemetry_for_reports(
    spark, data_dir, folder, caplog
):
    caplog.set_level(logging.INFO, "streamgauge")
    data_path = str(data_dir)
    append_to_folder(spark, data_path, inserts=2, interval=SHORT_INTERVAL)
    with following("union_append", partial(stream_table, spark, data_path), folder):
        append_to_folder(spark, data_path, inserts=2, interval=SHORT_INTERVAL)

    row_counts_df = tables.verify_event_tables(spark, data_path).select(
        "table_name", "row_count"
    )
    assert dict(collect_sorted(row_counts_df)) == {"input_table": 15} | dict.fromkeys(
        EVENT_TYPE_BY_TABLE, 30
    )
    assert collect_sorted(
        health.rate_report(spark, folder.path).select("input_rows")
    ) == [(60,)]
    assert health.watermark_lag_report(spark, folder.path).count() == 1
    assert collect_sorted(
        telemetry.run_lifecycle(spark, folder.path).select("status")
    ) == [("stopped",)]
    add_rows(Path(folder.path), cluster_nodes=[])
    advice_df = health.shuffle_partition_advice(spark, folder.path)
    assert collect_sorted(advice_df.select("in_use", "configured")) == [(2, 2)]
    assert "union_append batch 0: 12 rows" in caplog.text


def test_writer_populates_user_schema_at_configured_interval(
    spark, output_dir, own_schema
):
    start_time = time.monotonic()
    populate_user_schema(spark, output_dir, inserts=3, interval=timedelta(seconds=1))

    assert time.monotonic() - start_time >= 2
    assert spark.table("input_table").count() == 1 + 2 + 4
    insert_counts_df = (
        spark.table("login_events").groupBy("event_time", "event_type").count()
    )
    assert [row[1:] for row in collect_sorted(insert_counts_df)] == [
        ("login", 2),
        ("login", 4),
        ("login", 8),
    ]


def test_synthetic_stream_progress_matches_emitted_rows(spark, folder):
    stream = STANDARD_STREAMS["plain"].over(
        partial(synthetic_stream, spark), folder, STREAM_SETTINGS
    )
    batches = []
    with stream.running(
        lambda batch_df, _: batches.append(batch_df.select("id").collect())
    ) as query:
        wait_until(query, lambda: len(query.recentProgress) >= 3)

    reported_counts = [report.numInputRows for report in query.recentProgress]
    assert reported_counts[:3] == [len(ids) for ids in batches[:3]] == [200] * 3
    assert batches[0] != batches[1]
    assert {id for ids in batches for (id,) in ids} <= set(range(100))


def test_event_tables_can_be_streamed_from_catalog(spark, data_dir, folder, own_schema):
    data_path = add_rows(
        data_dir, input_table=[make_event(id % 3 or None, id / 7) for id in range(200)]
    )
    tables.build_event_tables(spark, data_path)
    spark.catalog.setCurrentDatabase("default")

    catalog.use_schema(spark, own_schema, ERROR_TABLES)
    with following("union_complete", partial(catalog.stream, spark), folder):
        spark.sql(
            "INSERT INTO late_error_events VALUES (9, now() - INTERVAL 1 DAY, 'error')"
        )

    expected_df = count_per_window(union_all(map(spark.table, ERROR_TABLES)))
    actual_df = spark.read.parquet(f"{folder.path}/union_complete/result")
    assert collect_sorted(actual_df) == collect_sorted(expected_df)
    with pytest.raises(MissingTableError, match="accounts is missing from schema"):
        catalog.use_schema(spark, own_schema, ["accounts"])


def test_failed_run_is_recorded(spark, data_dir, folder):
    data_path = add_rows(data_dir, input_table=[make_event(1, 0)])
    error_expr = raise_error("on purpose")
    failing_stream = replace(
        STANDARD_STREAMS["plain"], aggregate=lambda df, _: df.select(error_expr)
    )
    with pytest.raises(StreamingQueryException, match="on purpose"):
        follow(
            failing_stream,
            partial(stream_table, spark, data_path),
            folder,
            discard=True,
        )

    assert collect_sorted(
        read_table(spark, folder.path, "stream_runs").select("outcome")
    ) == [("failed",)]
    assert collect_sorted(
        telemetry.run_lifecycle(spark, folder.path).select("status")
    ) == [("failed",)]


def test_reports_are_available_while_query_is_active(spark, data_dir, folder):
    data_path = add_rows(data_dir, input_table=[make_event(1, 0)] * 3)
    add_rows(Path(folder.path), cluster_nodes=[{"node_id": 1, "cluster_id": 7}])

    def read_runs() -> list[tuple]:
        return collect_sorted(
            read_table(spark, folder.path, "stream_runs").select(
                "cluster_id", "outcome"
            )
        )

    with following(
        "complete", partial(stream_table, spark, data_path), folder, cluster_id=7
    ):
        (query,) = spark.streams.active
        wait_until(query, (folder / "stream_progress.parquet").names)
        assert collect_sorted(
            health.rate_report(spark, folder.path).select("input_rows")
        ) == [(3,)]
        assert (
            health.shuffle_partition_advice(spark, folder.path).first().verdict
            == "too_few"
        )
        assert (read_runs(), query.isActive) == ([(7, None)], True)

    assert read_runs() == [(7, "stopped")]


def test_health_checks_report_cumulative_batch_metrics(spark, data_dir):
    rows = [make_event(id, 60 * hour) for hour in range(5) for id in (1, 1, None)] + [
        make_event(1, None, 0)
    ]
    nodes = [
        {"cluster_id": cluster_id, "memory_bytes": 10**9} for cluster_id in (3, 3, 4)
    ]
    data_path = add_rows(data_dir, input_table=rows, cluster_nodes=nodes)

    checks_df = telemetry.monitor_live_stream(
        spark, data_path, settings=StreamSettings("default", 2)
    )

    assert [check[:6] for check in collect_sorted(checks_df)] == [
        (timestamp_at(hours=hour), 3 * hour + 4, 2 * hour + 2, 3, 8, 2 * 10**9)
        for hour in range(5)
    ]
    checks = records(checks_df.orderBy("arrival_hour"))
    state_sizes = [check["state_bytes"] for check in checks]
    slope, _ = linear_regression(
        [(check["ts"] - checks[0]["ts"]) / HOUR for check in checks], state_sizes
    )
    hours_left = pytest.approx((2 * 10**9 - state_sizes[-1]) / slope)
    assert [check["hours_left"] for check in checks] == [None] * 4 + [hours_left]
