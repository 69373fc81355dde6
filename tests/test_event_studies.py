"""Tests for the lateness and batching analyses, using inputs small enough to verify by hand."""

from __future__ import annotations

from pytest import approx

from streamgauge.jobs import events, streams
from streamgauge.sources.schemas import EVENT_TABLES
from tests.support.tables import add_rows, timestamp_at, make_event, collect_sorted

MICROSECONDS_PER_MINUTE = 60_000_000
MICROSECOND_IN_MINUTES = 1 / MICROSECONDS_PER_MINUTE
EMPTY_EVENT_TABLES = dict.fromkeys(EVENT_TABLES, ())


def test_append_mode_evicts_state_when_watermark_reaches_window_end(spark, data_dir):
    on_time_events = [
        make_event(1, 0),
        make_event(1, 0),
        make_event(None, 0.5),
        make_event(2, 10.5),
        make_event(2, 11),
    ]
    late_events = [
        make_event(1, 0.2, 12),
        make_event(3, -5, 13),
        make_event(4, None, 14),
    ]
    data_path = add_rows(
        data_dir, error_events=on_time_events, late_error_events=late_events
    )

    assert collect_sorted(events.state_size_by_mode(spark, data_path)) == [
        (timestamp_at(), 2, 2, 2, timestamp_at(minutes=-9.5)),
        (timestamp_at(minutes=10), 1, 3, 3, timestamp_at(minutes=0.5)),
        (timestamp_at(minutes=11), 1, 4, 2, timestamp_at(minutes=1)),
        (timestamp_at(minutes=12), 0, 4, 2, timestamp_at(minutes=1)),
        (timestamp_at(minutes=13), 1, 5, 2, timestamp_at(minutes=1)),
    ]


def test_lateness_is_measured_against_strictly_earlier_arrivals(spark, data_dir):
    tied_arrivals = [make_event(1, 100), make_event(2, 0, 100)]
    later_arrivals = [
        make_event(3, 94.5, 101),
        make_event(3, 94.5, 101),
        make_event(None, 95, 101),
        make_event(4, 39, 102),
    ]
    data_path = add_rows(
        data_dir,
        error_events=tied_arrivals,
        late_error_events=[*later_arrivals, make_event(5, None, 0)],
    )

    assert collect_sorted(events.watermark_delay_tradeoff(spark, data_path)) == [
        (1, 4, 4 / 6, 3, 1),
        (5, 3, 3 / 6, 2, 2),
        (10, 1, 1 / 6, 1, 3),
        (60, 1, 1 / 6, 1, 3),
        (720, 0, 0, 0, 5),
        (1500, 0, 0, 0, 5),
    ]


def test_row_on_trigger_boundary_waits_full_interval(spark, data_dir):
    rows = [make_event(None, None, second / 60) for second in (0, 0, 4.5, 30)]
    data_path = add_rows(data_dir, **EMPTY_EVENT_TABLES | {"login_events": rows})

    assert collect_sorted(events.trigger_interval_tradeoff(spark, data_path)) == [
        ("login_events", 1, 31, 28, 28 / 31, 2, approx(3.5 / 4)),
        ("login_events", 5, 7, 5, 5 / 7, 3, approx(15.5 / 4)),
        ("login_events", 30, 2, 0, 0, 3, approx(115.5 / 4)),
        ("login_events", 60, 1, 0, 0, 4, approx(205.5 / 4)),
        ("login_events", 300, 1, 0, 0, 4, approx(1165.5 / 4)),
    ]


def test_window_settle_times_use_nearest_rank_and_inclusive_ten_minute_cutoff(
    spark, data_dir
):
    arrival_minutes = [0.5, 0.5, 11, 11 + MICROSECOND_IN_MINUTES]
    late_events = [make_event(2, 1, 3), make_event(2, None, 3)]
    data_path = add_rows(
        data_dir,
        error_events=[make_event(1, 0, minute) for minute in arrival_minutes],
        late_error_events=late_events,
    )

    assert collect_sorted(events.window_settle_times(spark, data_path)) == [
        (
            timestamp_at(),
            4,
            -MICROSECONDS_PER_MINUTE // 2,
            10 * MICROSECONDS_PER_MINUTE + 1,
            10 * MICROSECONDS_PER_MINUTE + 1,
            0.75,
        ),
        (
            timestamp_at(minutes=1),
            1,
            MICROSECONDS_PER_MINUTE,
            MICROSECONDS_PER_MINUTE,
            MICROSECONDS_PER_MINUTE,
            1,
        ),
    ]


def test_tiers_are_normalized_and_default_to_unknown(spark, data_dir):
    tiers = {1: " TEAM ", 2: "team", 3: "  ", 4: None, 5: "ÉLITE"}
    data_path = add_rows(
        data_dir,
        accounts=[{"id": id, "tier": tier} for id, tier in tiers.items()],
        login_events=[
            make_event(1, 0) | {"event_type": "error"},
            make_event(3, 0),
            make_event(1, None, 0),
        ],
        late_login_events=[make_event(5, 1, 900)],
        error_events=[
            make_event(2, 0.5),
            make_event(2, 0.5),
            make_event(4, 0),
            make_event(None, 0),
        ],
        late_error_events=[
            make_event(2, 1 - MICROSECOND_IN_MINUTES, 900),
            make_event(9, 0),
        ],
    )

    assert collect_sorted(streams.tier_error_rates(spark, data_path)) == [
        (timestamp_at(), "team", 1, 3, 0.75),
        (timestamp_at(), "unknown", 1, 3, 0.75),
        (timestamp_at(minutes=1), "Élite", 1, 0, 0),
    ]
