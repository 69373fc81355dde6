"""Test how watermarks emit, retain and drop events, using a hand-calculated timeline."""

from __future__ import annotations

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, length, window

from streamgauge.functions.clock import MINUTE
from streamgauge.jobs import events, streams, telemetry
from streamgauge.operators.windows import with_watermark
from streamgauge.sources.tables import stream_table
from streamgauge.streaming.runner import Stream
from streamgauge.streaming.settings import StreamSettings
from streamgauge.streaming.sinks import NOOP_SINK
from tests.support.tables import (
    BASE_TIME,
    add_rows,
    timestamp_at,
    make_event,
    collect_sorted,
)

STREAM_SETTINGS = StreamSettings(shuffle_partitions=2)

# Each event has a unique id. Arguments are (id, event time, arrival time), with times in minutes.
ON_TIME_EVENTS = [
    make_event(1, 0),
    make_event(2, 50),
    make_event(3, 110),
    make_event(4, 170),
]
LATE_EVENTS = [
    make_event(
        10, 58, 55
    ),  # Future-dated: advances the first watermark to 48 instead of 40
    make_event(
        11, 5, 70
    ),  # Very late, but the second batch does not drop late events yet
    make_event(12, 39, 125),  # Older than either watermark (40 or 48)
    make_event(13, 47.99, 125),  # Its window ends exactly at the watermark of 48
    make_event(14, 48, 125),  # In the earliest window that is not dropped
    make_event(15, 140),
    make_event(16, None, 140),
]


@pytest.fixture(scope="module")
def timeline(tmp_path_factory) -> str:
    return add_rows(
        tmp_path_factory.mktemp("timeline"),
        error_events=ON_TIME_EVENTS,
        late_error_events=LATE_EVENTS,
        login_events=ON_TIME_EVENTS,
        late_login_events=LATE_EVENTS,
    )


def ids(df: DataFrame) -> list[int]:
    return [id for (id,) in collect_sorted(df.select("id"))]


@pytest.mark.parametrize(
    ("job", "expected"),
    [
        (streams.union_window_complete, [1, 2, 3, 4, 10, 11, 12, 13, 14, 15]),
        (streams.open_window_state, [4]),
    ],
)
def test_windowed_counts_include_expected_events(spark, timeline, job, expected):
    assert ids(job(spark, timeline, settings=STREAM_SETTINGS)) == expected


def test_recovered_late_rows_match_dropped_counts_in_stream_progress(spark, timeline):
    recovered_df = events.late_dropped_groups(spark, timeline)
    progress_df = telemetry.capture_stream_progress(
        spark, timeline, settings=STREAM_SETTINGS
    )

    assert collect_sorted(recovered_df.select("batch_hour", "id", "watermark")) == [
        (timestamp_at(hours=2), 12, timestamp_at(minutes=48)),
        (timestamp_at(hours=2), 13, timestamp_at(minutes=48)),
    ]
    assert collect_sorted(
        progress_df.select("batch_no", "input_rows", "watermark", "dropped_groups")
    ) == [
        (0, 3, None, 0),
        (1, 2, timestamp_at(minutes=48), 0),
        (2, 6, timestamp_at(minutes=100), 2),
    ]


def test_dashboard_shows_state_growth_in_complete_mode_and_eviction_in_append_mode(
    spark, timeline
):
    dashboard_df = telemetry.output_mode_dashboard(
        spark, timeline, settings=STREAM_SETTINGS
    )

    assert collect_sorted(
        dashboard_df.select("output_mode", "batch_no", "input_rows", "state_keys")
    ) == [
        ("append", 0, 3, 3),
        ("append", 1, 2, 3),
        ("append", 2, 6, 3),
        ("complete", 0, 3, 3),
        ("complete", 1, 2, 5),
        ("complete", 2, 6, 10),
    ]


def test_window_start_is_inclusive_and_end_is_exclusive(spark, data_dir):
    event_times = [BASE_TIME, timestamp_at(seconds=59.999999), timestamp_at(seconds=60)]
    data_path = add_rows(
        data_dir,
        input_table=[make_event(None, 0) | {"event_time": t} for t in event_times],
    )

    counts_df = streams.window_count_complete(
        spark, data_path, settings=STREAM_SETTINGS
    )
    assert collect_sorted(counts_df) == [
        (BASE_TIME, None, 2),
        (BASE_TIME + MINUTE, None, 1),
    ]


def test_append_mode_rejects_window_on_pre_watermark_column(spark, timeline, folder):
    errors_df = stream_table(spark, timeline, "error_events")
    counts_df = (
        with_watermark(errors_df)
        .groupBy(window(errors_df["event_time"], "1 minute"))
        .count()
    )

    with pytest.raises(AnalysisException, match="STREAMING_OUTPUT_MODE"):
        Stream("stale_column", counts_df, folder).drain(NOOP_SINK)


def test_output_mode_validation_reports_reason_only_for_rejected_queries(
    spark, timeline
):
    validation_df = streams.output_mode_validation(
        spark, timeline, settings=STREAM_SETTINGS
    )

    with_reason_df = validation_df.filter(length("reason") > 0)
    assert collect_sorted(with_reason_df.drop("reason")) == [
        ("count", "append", False, None),
        ("passthrough", "complete", False, None),
    ]
    assert validation_df.filter(isnull("reason") & col("accepted")).count() == 4
