"""Test the jobs that create, generate, load, validate and maintain the event tables."""

from __future__ import annotations

import math
from collections import Counter
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit

from streamgauge.functions.clock import DAY
from streamgauge.jobs import events, tables
from streamgauge.jobs.events.dropped import apply_corrections
from streamgauge.jobs.tables.compact import compact_by_hour, describe_folders
from streamgauge.jobs.tables.load import load_new_rows
from streamgauge.sources.generator import LOAD_PROFILES
from streamgauge.sources.ledger import with_source_file
from streamgauge.sources.schemas import (
    EVENT_TYPE_BY_TABLE,
    EVENT_TABLES,
    SCHEMAS,
    SchemaMismatchError,
)
from streamgauge.sources.stored import AppendTable
from streamgauge.sources.tables import MissingTableError, read_table, create_small_df
from tests.support.faults import crash_at
from tests.support.tables import (
    add_rows,
    timestamp_at,
    make_event,
    create_df,
    records,
    collect_sorted,
)

EMPTY_EVENT_TABLES = dict.fromkeys(EVENT_TYPE_BY_TABLE, ())


def assert_within_binomial_tolerance(
    count: int, trials: int, probability: float
) -> None:
    assert abs(count - trials * probability) <= 5 * math.sqrt(
        trials * probability * (1 - probability)
    )


@settings(database=None)
@given(st.integers(0, 5000))
def test_inserts_for_returns_minimum_inserts_to_reach_row_count(target_rows):
    def count_rows(num_inserts: int) -> int:
        return sum(min(200, 2**round_no) for round_no in range(1, num_inserts + 1))

    num_inserts = LOAD_PROFILES["error_events"].inserts_for(target_rows)
    assert count_rows(num_inserts) >= target_rows
    assert num_inserts == 0 or count_rows(num_inserts - 1) < target_rows


@pytest.mark.parametrize(
    ("table", "rows"), [("input_table", 286_655), ("login_events", 286_854)]
)
def test_load_profile_generates_two_hours_of_on_time_events(spark, table, rows):
    generated_df = LOAD_PROFILES[table].events(spark, 1440, lit(timestamp_at()))
    late_count = count_if(col("event_time") != col("round_time")).alias("late")
    totals_df = generated_df.agg(
        F.count("*").alias("rows"), F.max("round_time").alias("end"), late_count
    )
    assert collect_sorted(totals_df) == [(rows, timestamp_at(hours=2), 0)]


def test_generated_events_ramp_up_and_share_one_delay_per_insert(
    spark, data_dir, output_dir
):
    data_path = add_rows(
        data_dir,
        input_table=[make_event(None, None, 3)] + [make_event(1, 0, 9)] * 99_999,
    )
    generated_df = tables.generate_load_events(spark, data_path, output_dir)
    rows = records(generated_df.orderBy("round_no", "event_no"))

    assert [(row["round_no"], row["event_no"], row["round_time"]) for row in rows] == [
        (round_no, event_no, timestamp_at(minutes=3, seconds=5 * round_no))
        for round_no in range(1, 507)
        for event_no in range(1, min(200, 2**round_no) + 1)
    ]
    delays = {(row["round_no"], row["round_time"] - row["event_time"]) for row in rows}
    assert len(delays) == 506 and {delay for _, delay in delays} == {0 * DAY, DAY}
    assert_within_binomial_tolerance(
        sum(delay == DAY for _, delay in delays), 506, 5 / 101
    )
    id_counts = Counter(row["id"] for row in rows)
    assert set(id_counts) == set(range(100))
    for count in id_counts.values():
        assert_within_binomial_tolerance(count, len(rows), 1 / 100)

    assert (
        tables.generate_load_events(spark, data_path, output_dir)
        .exceptAll(generated_df)
        .isEmpty()
    )


def test_rebuild_resets_user_schema(spark, data_dir, own_schema):
    data_path = add_rows(
        data_dir, input_table=[make_event(1, 0), make_event(None, None, 1)]
    )
    tables.build_event_tables(spark, data_path)
    spark.sql("INSERT INTO login_events (id) VALUES (5)")
    assert collect_sorted(spark.table("login_events").filter("id = 5")) == [
        (5, None, "login")
    ]
    spark.sql("CREATE TABLE leftover (id INT) USING parquet")

    tables.build_event_tables(spark, data_path)

    assert spark.catalog.currentDatabase() == own_schema.lower()
    assert {table.name for table in spark.catalog.listTables()} == set(EVENT_TABLES)
    assert spark.table("login_events").count() == 2


@pytest.mark.parametrize("name", ["frozen", None])
def test_existing_snapshot_is_not_refreshed(spark, data_dir, name):
    data_path = add_rows(
        data_dir, input_table=[make_event(1, 0), make_event(1, None, 0)]
    )
    initial_stats = collect_sorted(
        tables.snapshot_input_table(spark, data_path, table=name)
    )
    add_rows(data_dir, input_table=[make_event(2, 5)])

    assert initial_stats == [
        ("event_time", 2, "timestamp", 2, 1, 1),
        ("id", 1, "bigint", 2, 2, 1),
    ]
    assert (
        collect_sorted(tables.snapshot_input_table(spark, data_path, table=name))
        == initial_stats
    )


def test_verification_reports_missing_table_or_schema_mismatch(spark, data_dir: Path):
    data_path = add_rows(data_dir, **EMPTY_EVENT_TABLES)
    with pytest.raises(
        MissingTableError, match="input_table is missing.*holds: error_events, "
    ):
        tables.verify_event_tables(spark, data_path)

    pq.write_table(pa.table({"id": ["one"]}), data_dir / "input_table.parquet")
    for job in (tables.verify_event_tables, tables.load_event_tables):
        with pytest.raises(
            SchemaMismatchError, match="id is string.*event_time is missing"
        ):
            job(spark, data_path)


@pytest.mark.parametrize("after", [False, True])
def test_retry_after_crash_loads_rows_exactly_once(spark, data_dir, folder, after):
    rows = [
        make_event(1, 0),
        make_event(1, 0),
        make_event(None, None, 1),
        make_event(2, -5, 2),
    ]
    source_df = with_source_file(
        read_table(spark, add_rows(data_dir, input_table=rows), "input_table")
    )
    table = AppendTable(folder, SCHEMAS["input_table"])
    load_new_rows(source_df.filter(col("arrived_at") <= timestamp_at()), table)
    with crash_at("commit=2", after=after):
        load_new_rows(source_df, table)

    load_new_rows(source_df, table)

    assert collect_sorted(table.read()) == collect_sorted(
        create_df(spark, "input_table", rows)
    )
    assert [table.record(commit)["rows"] for commit in table.commits()] == [2, 2] + [
        0
    ] * after


def test_consolidation_normalizes_valid_rows_and_quarantines_invalid_rows_unchanged(
    spark, data_dir, output_dir
):
    logins = [
        make_event(1, 0) | {"event_type": " LOGIN "},
        make_event(None, 0) | {"event_type": " LOGIN "},
    ]
    data_path = add_rows(data_dir, **EMPTY_EVENT_TABLES | {"login_events": logins})
    tables.consolidate_events(spark, data_path, output_dir)

    def read_output(name: str) -> list[tuple]:
        df = spark.read.parquet(f"{output_dir}/consolidate_events/{name}")
        return collect_sorted(df.select("id", "event_type"))

    assert read_output("events") == [(1, "login")]
    assert read_output("quarantine") == [(None, " LOGIN ")]


def test_compaction_splits_large_partition_across_files_and_preserves_rows(
    spark, data_dir, folder
):
    rows = (
        [make_event(7, 1)] * 25_000
        + [make_event(id, 61) for id in range(10_000)]
        + [make_event(1, None, 0)]
    )
    for part in range(5):
        add_rows(data_dir, error_events=rows[part::5])
    source_df = read_table(spark, str(data_dir), "error_events")

    table = compact_by_hour([source_df], folder, max_file_rows=10_000)

    assert collect_sorted(table.read().drop("event_hour")) == collect_sorted(source_df)
    partition_stats_df = describe_folders(table)
    assert collect_sorted(partition_stats_df.select("event_hour", "file_count")) == [
        (None, 1),
        (timestamp_at(), 3),
        (timestamp_at(hours=1), 1),
    ]
    assert partition_stats_df.filter("largest_file_rows > 10000").isEmpty()


def test_backfill_updates_only_requested_dates(spark, data_dir, output_dir):
    today = make_event(1, 0)
    yesterday = make_event(1, -1440, 0)
    data_path = add_rows(
        data_dir, **EMPTY_EVENT_TABLES | {"error_events": [today, yesterday]}
    )
    events.window_count_backfill(spark, data_path, output_dir)
    add_rows(data_dir, late_error_events=[today, yesterday])

    counts_df = events.window_count_backfill(
        spark, data_path, output_dir, dates=[timestamp_at(days=-1).date()]
    )
    assert collect_sorted(counts_df.select("start", "count")) == [
        (timestamp_at(days=-1), 2),
        (timestamp_at(), 1),
    ]


def test_apply_corrections_is_null_safe_and_idempotent(spark):
    key_schema = "event_date date, start timestamp, id bigint"
    counts = [{"id": id, "published_count": 5, "count": 5} for id in (None, 1)]
    published_df = create_small_df(
        spark, counts, f"{key_schema}, published_count bigint, count bigint"
    )
    dropped_counts = [{"id": id, "dropped_rows": 2} for id in (None, 2)]
    corrections_df = create_small_df(
        spark, dropped_counts, f"{key_schema}, dropped_rows bigint"
    )

    corrected_df = apply_corrections(published_df, corrections_df)

    assert collect_sorted(corrected_df.drop("event_date", "start")) == [
        (None, 5, 7),
        (1, 5, 5),
        (2, 0, 2),
    ]
    assert collect_sorted(
        apply_corrections(corrected_df, corrections_df)
    ) == collect_sorted(corrected_df)
