"""Boundary tests for the interval join of errors to logins in the preceding hour."""

from __future__ import annotations

import pytest

from streamgauge.jobs import streams
from streamgauge.jobs.streams.correlate import TABLES, compute_salt_grids
from streamgauge.sources.tables import read_tables
from tests.support.tables import add_rows, timestamp_at, make_event, collect_sorted

MICROSECOND_IN_MINUTES = 1 / 60_000_000

# BASE_TIME is 02:00, so minute 120 starts both a clock hour and one of the join's time buckets.
# It is also the boundary that splits the arrivals (minutes 0 to 240) into two micro-batches.
LOGINS = [
    make_event(0, 0),
    make_event(1, 70),
    make_event(1, 70),
    make_event(2, 125),
    make_event(3, 130, 140),
    make_event(0, 240),
]
ERRORS = [
    make_event(1, 70 - MICROSECOND_IN_MINUTES),  # before the login
    make_event(1, 70),
    make_event(1, 130),  # exactly one hour after the login
    make_event(1, 130 + MICROSECOND_IN_MINUTES),
    make_event(2, 125, 134),  # delayed, but within the watermark
    make_event(3, 135),  # its login arrives ten minutes late and is dropped
    make_event(3, 135),
    make_event(None, 135),
    make_event(4, 229 - MICROSECOND_IN_MINUTES),
    make_event(4, 229),  # not yet finalized by the watermark
    make_event(5, 240),
]


@pytest.fixture
def edge_cases(data_dir) -> str:
    return add_rows(data_dir, error_events=ERRORS, login_events=LOGINS)


def test_join_has_inclusive_bounds_and_preserves_duplicates(spark, edge_cases):
    assert collect_sorted(streams.join_errors_to_logins(spark, edge_cases)) == [
        *[(1, timestamp_at(minutes=70), timestamp_at(minutes=70))] * 2,
        *[(1, timestamp_at(minutes=130), timestamp_at(minutes=70))] * 2,
        (2, timestamp_at(minutes=125), timestamp_at(minutes=125)),
    ]


def test_finalized_errors_without_login_are_reported_as_unmatched(spark, edge_cases):
    assert collect_sorted(
        streams.errors_without_login(spark, edge_cases).drop("arrived_at")
    ) == [
        (1, timestamp_at(minutes=70, microseconds=-1)),
        (1, timestamp_at(minutes=130, microseconds=1)),
        *[(3, timestamp_at(minutes=135))] * 2,
        (4, timestamp_at(minutes=229, microseconds=-1)),
    ]


def test_salt_grid_has_required_splits_with_square_root_replication(spark, data_dir):
    """ID 1 has 10% of both tables, ID 2 has 20% of the errors and ID 3 has 20% of the logins."""
    errors, logins = (
        [make_event(id, 0) for id in [1, hot_id, hot_id, *[9] * 7]] for hot_id in (2, 3)
    )
    data_path = add_rows(
        data_dir, error_events=errors * 1000, login_events=logins * 1000
    )

    grids_df = compute_salt_grids(
        read_tables(spark, data_path, TABLES), partitions=2000
    ).drop("first_period")

    assert collect_sorted(grids_df.filter("id < 9")) == [
        (1, 20, 20),
        (2, 400, 1),
        (3, 1, 400),
    ]
