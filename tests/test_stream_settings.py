"""Test that streams apply their settings and restore the Spark session configuration."""

from __future__ import annotations

from dataclasses import replace
from datetime import timedelta
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark.sql.streaming import DataStreamWriter

from streamgauge.functions.clock import HOUR, MINUTE
from streamgauge.jobs import streams, telemetry
from streamgauge.jobs.streams.standard import WindowedCountConfig
from streamgauge.operators.windows import count_per_start
from streamgauge.session import conf_overrides, job_group
from streamgauge.sources.tables import MissingTableError, stream_table
from streamgauge.streaming.runner import Stream, await_rows
from streamgauge.streaming.settings import (
    DEFAULT_SETTINGS,
    SHUFFLE_PARTITIONS_KEY,
    SettingsIgnoredError,
    StreamSettings,
)
from streamgauge.streaming.sinks import NOOP_SINK
from tests.support.faults import crash_at
from tests.support.metrics import task_metrics
from tests.support.tables import (
    add_rows,
    timestamp_at,
    make_event,
    records,
    collect_sorted,
)


@pytest.fixture
def few_events(data_dir) -> str:
    """Write three event groups per table, one hour apart, with two rows in the first group."""
    rows = [
        make_event(1, 0),
        make_event(1, 0.5),
        make_event(None, 60),
        make_event(2, 120),
        make_event(3, None, 120),
    ]
    return add_rows(
        data_dir, input_table=rows, error_events=rows, late_error_events=rows
    )


@pytest.mark.parametrize("wrong", [{"state_store": "paper"}, {"shuffle_partitions": 0}])
def test_rejects_invalid_settings(wrong):
    with pytest.raises(ValueError, match=next(iter(wrong))):
        StreamSettings(**wrong)


def test_shuffle_partitions_fall_back_to_session_conf_then_default_parallelism(spark):
    with conf_overrides(spark, {SHUFFLE_PARTITIONS_KEY: "11"}):
        assert StreamSettings(shuffle_partitions=3).partitions(spark) == 3
        assert DEFAULT_SETTINGS.partitions(spark) == 11
        spark.conf.unset(SHUFFLE_PARTITIONS_KEY)
        assert (
            DEFAULT_SETTINGS.partitions(spark) == spark.sparkContext.defaultParallelism
        )


def test_confirm_raises_when_checkpoint_overrides_new_settings(
    spark, few_events, data_dir, folder
):
    counts_df = count_per_start(stream_table(spark, few_events, "input_table"))
    initial_stream = Stream(
        "pinned", counts_df, folder, "complete", StreamSettings("default", 2)
    )
    initial_stream.settings.confirm(spark, initial_stream.drain(NOOP_SINK))

    add_rows(data_dir, input_table=[make_event(4, 130)])
    restarted_stream = replace(initial_stream, settings=StreamSettings("rocksdb", 3))
    with pytest.raises(SettingsIgnoredError, match=r"\('default', 2\) instead of"):
        restarted_stream.settings.confirm(spark, restarted_stream.drain(NOOP_SINK))


def test_stream_runs_in_configured_scheduler_pool(spark, few_events, folder):
    sc, pools = spark.sparkContext, []
    source_df = stream_table(spark, few_events, "input_table")
    stream = Stream(
        "pooled", source_df, folder, settings=StreamSettings(scheduler_pool="readers")
    )

    stream.drain(
        lambda batch_df, _: pools.append(sc.getLocalProperty("spark.scheduler.pool"))
    )

    assert pools == ["readers"]
    assert sc.getLocalProperty("spark.scheduler.pool") is None


def test_job_group_sets_and_clears_group_id(spark):
    with job_group(spark, "a label"):
        spark.range(1).count()

    assert spark.sparkContext.statusTracker().getJobIdsForGroup("a label")
    assert spark.sparkContext.getLocalProperty("spark.jobGroup.id") is None


def test_passthrough_with_discard_consumes_input_without_writing_rows(
    spark, few_events, folder
):
    assert streams.stream_passthrough(
        spark, few_events, folder.path, discard=True
    ).isEmpty()
    assert (folder / "discarded_passthrough").names() == ["checkpoint"]
    assert (folder / "discarded_passthrough/checkpoint/commits").names() == ["0"]


def test_suite_stops_streams_and_restores_conf_on_failure(spark, few_events):
    original_conf = spark.conf.getAll
    with crash_at("/complete/_result/commit=0", after=False):
        streams.run_stream_suite(spark, few_events)

    assert not spark.streams.active
    assert spark.conf.getAll == original_conf


def test_suite_fails_fast_on_missing_table(spark, data_dir):
    data_path = add_rows(data_dir, input_table=[make_event(1, 0)])
    with pytest.raises(
        MissingTableError, match="error_events is missing.*holds: input_table"
    ):
        streams.run_stream_suite(spark, data_path)


def test_plan_report_shows_shuffle_and_state_only_for_aggregation(spark, few_events):
    plans_df = streams.stream_plan_report(spark, few_events)

    assert collect_sorted(plans_df.drop("plan")) == [
        ("passthrough", "extended", 1, 0, False, False),
        ("passthrough", "short", 1, 0, False, False),
        ("watermarked_count", "extended", 2, 1, True, True),
        ("watermarked_count", "short", 2, 1, True, True),
    ]
    for row in records(plans_df):
        assert ("Optimized Logical Plan" in row["plan"]) == (
            row["plan_kind"] == "extended"
        )


def test_timed_passthrough_uses_five_second_trigger(spark, few_events):
    spy_kwargs = {"autospec": True, "side_effect": DataStreamWriter.trigger}
    with patch.object(DataStreamWriter, "trigger", **spy_kwargs) as trigger:
        result_df = streams.stream_passthrough_timed(spark, few_events)

    assert [call.kwargs for call in trigger.call_args_list] == [
        {"processingTime": "5 seconds"}
    ]
    assert collect_sorted(result_df.select("row_count")) == [(1,), (2,), (2,)]


def test_await_rows_times_out_when_too_few_rows_arrive(spark, few_events, folder):
    stream = Stream("short", stream_table(spark, few_events, "input_table"), folder)
    with stream.running(NOOP_SINK) as query, pytest.raises(
        TimeoutError, match="2 rows short"
    ):
        query.processAllAvailable()
        await_rows(query, 7, patience=timedelta(seconds=0.5))


def test_windowed_counts_depend_on_output_mode_and_watermark_delay(spark, data_dir):
    on_time_events = [
        make_event(1, 0),
        make_event(1, 59),
        make_event(2, 100),
        make_event(3, 170),
    ]
    late_events = [make_event(1, 1, 70), make_event(1, 2, 130)]
    data_path = add_rows(
        data_dir, error_events=on_time_events, late_error_events=late_events
    )
    configs = [
        WindowedCountConfig("complete", 30 * MINUTE, MINUTE),
        WindowedCountConfig("update", 30 * MINUTE, 29 * MINUTE),
        WindowedCountConfig("append", 30 * MINUTE, HOUR),
    ]

    assert collect_sorted(
        streams.explore_stream_settings(spark, data_path, choices=configs)
    ) == [
        ("append", 30, 60, timestamp_at(), 1, 3, 1),
        ("append", 30, 60, timestamp_at(minutes=30), 1, 1, 1),
        ("complete", 30, 1, timestamp_at(), 1, 3, 3),
        ("complete", 30, 1, timestamp_at(minutes=30), 1, 1, 3),
        ("complete", 30, 1, timestamp_at(minutes=90), 1, 1, 2),
        ("complete", 30, 1, timestamp_at(minutes=150), 1, 1, 1),
        ("update", 30, 29, timestamp_at(), 1, 2, 2),
        ("update", 30, 29, timestamp_at(minutes=30), 1, 1, 1),
        ("update", 30, 29, timestamp_at(minutes=90), 1, 1, 1),
        ("update", 30, 29, timestamp_at(minutes=150), 1, 1, 1),
    ]


def test_resize_repartitions_state_and_resumes_stream(spark, data_dir, folder):
    data_path = add_rows(
        data_dir,
        error_events=[make_event(1, 0), make_event(None, 5)],
        late_error_events=[make_event(1, 0, 60)],
    )
    settings = StreamSettings(shuffle_partitions=2), StreamSettings("default", 5)
    with crash_at("carried/commit=1", after=False):
        streams.resize_stream_state(spark, data_path, folder.path, *settings)

    migrated = collect_sorted(
        streams.resize_stream_state(spark, data_path, folder.path, *settings)
    )
    add_rows(data_dir, error_events=[make_event(None, 5), make_event(2, 61)])
    resumed = collect_sorted(
        streams.resize_stream_state(spark, data_path, folder.path, *settings)
    )

    assert migrated == [
        (timestamp_at(), 1, 1, 2),
        (timestamp_at(minutes=5), None, 1, 1),
    ]
    assert resumed == [
        (timestamp_at(), 1, 1, 2),
        (timestamp_at(minutes=5), None, 1, 2),
        (timestamp_at(minutes=61), 2, 0, 1),
    ]
    state_dirs = (
        folder / f"resize_stream_state/{version}/checkpoint/state/0"
        for version in ("old", "new")
    )
    assert [len(state_dir.names()) for state_dir in state_dirs] == [5, 2]


@pytest.mark.parametrize(
    ("job", "options"),
    [
        (telemetry.output_mode_dashboard, {}),
    ],
)
def test_replay_splits_large_hourly_batch_into_sorted_files(
    spark, data_dir, tmp_path, monkeypatch, job, options
):
    monkeypatch.setattr("streamgauge.sources.replay._LANE_BYTES", 1)
    ids = range(-300, 700)
    data_path = add_rows(
        data_dir, error_events=[make_event(id, 0) for id in ids], late_error_events=[]
    )

    with conf_overrides(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        metrics_df = job(spark, data_path, str(tmp_path / "output"), **options)

    paths = tmp_path.glob("output/*/arrivals/released/0/*/*.parquet")
    ids_per_file = [pq.ParquetFile(path).read()["id"].to_pylist() for path in paths]
    assert len(ids_per_file) > 1
    assert sorted(id for file_ids in ids_per_file for id in file_ids) == list(ids)
    for file_ids in ids_per_file:
        assert file_ids == sorted(
            file_ids, key=lambda id: id.to_bytes(8, "little", signed=True)
        )
    assert set(collect_sorted(metrics_df.select("input_rows"))) == {(len(ids),)}


def run_with_forced_spill(spark, job, data_path: str, **options):
    """Run the job with a one-row hash table limit, assert it spills, and return its result."""
    with patch("streamgauge.streaming.runner.ROWS_PER_HASH_TABLE", 1), task_metrics(
        spark
    ) as tasks:
        result_df = job(
            spark, data_path, settings=StreamSettings(shuffle_partitions=1), **options
        )

    post_shuffle_tasks = [
        task for task in tasks if task.shuffleReadMetrics().recordsRead()
    ]
    assert any(task.diskBytesSpilled() for task in post_shuffle_tasks)
    return result_df


def test_complete_mode_count_spills_without_data_loss(spark, few_events):
    counts_df = run_with_forced_spill(spark, streams.union_window_complete, few_events)

    assert collect_sorted(counts_df.drop("window_end")) == [
        (timestamp_at(), 1, 4),
        (timestamp_at(minutes=60), None, 2),
        (timestamp_at(minutes=120), 2, 2),
    ]


def test_suite_spills_without_data_loss(spark, few_events):
    assert collect_sorted(
        run_with_forced_spill(spark, streams.run_stream_suite, few_events)
    ) == [
        ("complete", 5, 3, 4, 3),
        ("plain", 5, 5, 5, 0),
        ("timed", 5, 5, 5, 0),
        ("union_append", 10, 2, 6, 1),
        ("union_complete", 10, 3, 8, 3),
    ]


def test_state_migration_spills_without_data_loss(spark, few_events):
    old_settings = StreamSettings("default", 5)
    migrated_df = run_with_forced_spill(
        spark, streams.resize_stream_state, few_events, old_settings=old_settings
    )

    assert collect_sorted(migrated_df.drop("start")) == [
        (None, 2, 2),
        (1, 4, 4),
        (2, 0, 2),
    ]


@pytest.mark.parametrize(
    "job",
    [
        streams.join_errors_to_logins,
        streams.output_mode_validation,
        streams.explore_stream_settings,
    ],
)
def test_jobs_without_state_size_metrics_disable_rocksdb_row_tracking(
    spark, few_events, data_dir, job
):
    add_rows(data_dir, login_events=[make_event(1, 0)])
    conf_key = "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows"
    original_start = DataStreamWriter.start
    observed_values = set()

    def spy_on_start(writer: DataStreamWriter):
        observed_values.add(spark.conf.get(conf_key, None))
        return original_start(writer)

    with patch.object(DataStreamWriter, "start", spy_on_start):
        job(spark, few_events)

    assert observed_values == {"false"}
    assert spark.conf.get(conf_key, None) is None


def test_output_mode_validation_spills_without_data_loss(spark, few_events):
    validation_df = run_with_forced_spill(
        spark, streams.output_mode_validation, few_events
    )

    assert collect_sorted(
        validation_df.filter("accepted").drop("accepted", "reason")
    ) == [
        ("count", "complete", 3),
        ("passthrough", "append", 10),
        ("watermarked_count", "append", 2),
        ("watermarked_count", "complete", 3),
    ]


def test_hourly_replay_spills_without_data_loss(spark, few_events, data_dir):
    add_rows(data_dir, error_events=[make_event(id, 0) for id in (4, 5, 6)])
    row_limit_patch = patch(
        "streamgauge.streaming.runner.ROWS_PER_REPLAYED_HASH_TABLE", 1
    )
    with row_limit_patch, task_metrics(spark) as tasks:
        report_df = streams.run_stream_suite(
            spark, few_events, settings=StreamSettings(shuffle_partitions=1)
        )

    post_shuffle_tasks = [
        task for task in tasks if task.shuffleReadMetrics().recordsRead()
    ]
    assert any(task.diskBytesSpilled() for task in post_shuffle_tasks)
    assert collect_sorted(report_df.filter("stream_name = 'union_append'")) == [
        ("union_append", 13, 5, 9, 1)
    ]


def test_old_state_stores_are_unloaded_before_migration(spark, few_events):
    jvm_state = spark._jvm.org.apache.spark.sql.execution.streaming.state
    old_settings = StreamSettings("default", 5)
    original_drain = Stream.drain
    loaded_counts = {}

    def spy_on_drain(stream: Stream, sink):
        query = original_drain(stream, sink)
        state_root = f"{query._jsq.streamingQuery().resolvedCheckpointRoot()}/state"
        provider_ids = (
            jvm_state.StateStoreProviderId(
                jvm_state.StateStoreId(state_root, 0, partition, "default"),
                query._jsq.runId(),
            )
            for partition in range(stream.settings.shuffle_partitions)
        )
        loaded_counts[stream.name] = sum(
            map(jvm_state.StateStore.isLoaded, provider_ids)
        )
        return query

    with patch.object(Stream, "drain", spy_on_drain):
        migrated_df = streams.resize_stream_state(
            spark, few_events, old_settings=old_settings
        )

    assert loaded_counts["before_resizing"] == 0
    assert collect_sorted(migrated_df.drop("start")) == [
        (None, 2, 2),
        (1, 4, 4),
        (2, 0, 2),
    ]
