"""Tests for the physical plan properties that let the reports scale to large tables."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import DataFrame

from streamgauge.jobs import events, health, collect_jobs, tables
from streamgauge.jobs.events.backfill import filter_by_dates
from streamgauge.jobs.telemetry.alerts import StateGrowthAlertSink, state_sizes
from streamgauge.operators.lookup import lookup_join
from streamgauge.operators.windows import count_per_window
from streamgauge.sources.schemas import EVENT_TYPE_BY_TABLE, EVENT_TABLES
from streamgauge.sources.tables import read_table, read_tables, stream_table
from streamgauge.streaming.runner import Stream
from tests.support.metrics import task_metrics
from tests.support.tables import (
    add_rows,
    timestamp_at,
    make_event,
    make_report,
    collect_sorted,
)

REPORT_JOBS = collect_jobs(events, health)


def get_executed_plan(df: DataFrame) -> str:
    """Return the current physical plan. After an action, this is the final AQE plan."""
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


def get_broadcast_join_keys(df: DataFrame) -> list[str]:
    return re.findall(r"BroadcastHashJoin \[.*?\], \[(.*?)\]", get_executed_plan(df))


@pytest.mark.parametrize("name", REPORT_JOBS)
def test_no_cross_join_udf_or_unbounded_broadcast(
    spark, empty_data, nothing_fits_broadcast, name
):
    df = REPORT_JOBS[name](spark, empty_data)

    assert not re.search(
        "CartesianProduct|NestedLoop|EvalPython|InPandas|collect_",
        get_executed_plan(df),
    )
    assert all("heavy_" in keys for keys in get_broadcast_join_keys(df))


def test_small_lookup_table_is_broadcast(spark, awkward_data):
    logins_df = read_table(spark, awkward_data, "login_events")
    accounts_df = read_table(spark, awkward_data, "accounts")

    joined_df = lookup_join(logins_df, accounts_df, "id", spread_by=["arrived_at"])
    assert len(get_broadcast_join_keys(joined_df)) == 1
    assert "hashpartitioning" not in get_executed_plan(joined_df)


def test_windowed_count_prunes_columns_and_aggregates_before_shuffle(
    spark, awkward_data
):
    plan = get_executed_plan(
        count_per_window(read_table(spark, awkward_data, "error_events"))
    )

    _, pre_shuffle_plan = plan.split("Exchange")
    assert "partial_count" in pre_shuffle_plan
    assert "ReadSchema: struct<id:bigint,event_time:timestamp>" in pre_shuffle_plan


def test_backfill_pushes_down_date_filter(spark, awkward_data):
    df = filter_by_dates(
        read_table(spark, awkward_data, "error_events"), [timestamp_at().date()]
    )
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(event_time", get_executed_plan(df)
    )


@pytest.mark.parametrize("job", [events.top_ids_per_window, health.slowest_batches])
def test_top_n_limit_is_applied_before_shuffle(spark, awkward_data, job):
    assert re.search(
        r"WindowGroupLimit .* 3, Partial", get_executed_plan(job(spark, awkward_data))
    )


@pytest.mark.parametrize(
    ("job", "measured"),
    [
        (health.state_growth, "state_operators"),
        (health.watermark_stalls, "event_time"),
        (health.resource_growth, "reading"),
    ],
)
def test_both_passes_of_an_ordered_report_share_one_scan(
    spark, awkward_data, job, measured
):
    """Counting keys may add another scan, but that scan does not read the measured column."""
    df = job(spark, awkward_data)
    df.collect()
    assert (
        len(re.findall(rf"FileScan parquet \S*{measured}#", get_executed_plan(df))) == 1
    )


@pytest.mark.parametrize(
    "job", [events.window_count_backfill, tables.consolidate_events]
)
def test_rewrite_reads_each_event_once(spark, awkward_data, job):
    with task_metrics(spark) as tasks:
        job(spark, awkward_data)

    records_read = sum(task.inputMetrics().recordsRead() for task in tasks)
    assert records_read == read_tables(spark, awkward_data, EVENT_TYPE_BY_TABLE).count()


def test_state_growth_alerts_read_each_batch_once(spark, data_dir, folder):
    """Every scan of a micro-batch adds to ``numInputRows``, so a rescan would inflate it."""
    data = add_rows(
        data_dir, stream_progress=[make_report("run", size, size) for size in range(11)]
    )
    sizes_df = state_sizes(stream_table(spark, data, "stream_progress"))

    query = Stream("read_once", sizes_df, folder).drain(
        StateGrowthAlertSink(folder, sizes_df)
    )

    assert query.lastProgress.numInputRows == 11


def test_hot_key_report_shuffles_per_minute_counts_only_for_hot_keys(spark, data_dir):
    """Id 0 accounts for exactly 1/200 of the rows, and id 1 has one row fewer."""
    rows = [make_event(id, minute) for id in range(2, 396) for minute in range(50)]
    rows += (
        [make_event(0, 3)] * 100
        + [make_event(1, 3)] * 99
        + [make_event(None, None, 3)] * 101
    )
    data = add_rows(data_dir, **dict.fromkeys(EVENT_TABLES, ()) | {"input_table": rows})

    with task_metrics(spark) as tasks:
        hot_keys = collect_sorted(
            events.hot_key_report(spark, data).drop("table_name", "share")
        )

    assert hot_keys == [(None, 101, None, None), (0, 100, timestamp_at(minutes=3), 100)]
    assert (
        0
        < sum(task.shuffleWriteMetrics().recordsWritten() for task in tasks)
        < len(rows) / 10
    )
