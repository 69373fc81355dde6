"""Check that approximate results are within their stated error bounds of the exact values."""

from __future__ import annotations

import random
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import timedelta

import pytest
from pyspark.sql.functions import spark_partition_id

from streamgauge.jobs import events, health, streams
from streamgauge.jobs.events.keys import measure_partition_skew
from streamgauge.operators.windows import event_window
from streamgauge.sources.tables import read_table
from tests.support.tables import (
    add_rows,
    timestamp_at,
    make_event,
    records,
    make_report,
    collect_sorted,
)


def assert_within_rank_error(
    estimate: int, values: list[int], quantile: float, error: float
) -> None:
    """Assert that the estimate is in ``values`` and within the relative rank ``error``."""
    sorted_values = sorted(values)
    tolerance = error * len(values) + 1
    min_rank = bisect_left(sorted_values, estimate) + 1
    max_rank = bisect_right(sorted_values, estimate)
    assert min_rank <= max_rank
    assert min_rank - tolerance <= quantile * len(values) <= max_rank + tolerance


def test_distinct_ids_per_minute(spark, data_dir):
    cardinalities = [0, 1, 7, 100, 1500, 9000, 30_000]
    rows = [
        make_event(id * 31, minute)
        for minute, cardinality in enumerate(cardinalities)
        for id in range(cardinality)
    ]
    rows += [make_event(None, minute) for minute in range(len(cardinalities))] + [
        make_event(5, None, 0)
    ]
    data_path = add_rows(data_dir, error_events=rows, late_error_events=[])
    baseline = collect_sorted(streams.approx_window_ids(spark, data_path))

    assert [count for _, count, _ in baseline] == [
        cardinality + 1 for cardinality in cardinalities
    ]
    assert baseline[0][2] == 0
    for (_, _, estimate), cardinality in zip(baseline, cardinalities, strict=True):
        assert abs(estimate - cardinality) <= 0.05 * cardinality + 2

    add_rows(data_dir, late_error_events=rows)
    with_duplicates = collect_sorted(streams.approx_window_ids(spark, data_path))
    assert with_duplicates == [
        (start, 2 * count, estimate) for start, count, estimate in baseline
    ]


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark, data_dir):
    frequent_id_counts = {7: 20_000, -1: 600, 2**62: 601, 8: 450, 9: 299}
    true_counts = Counter(frequent_id_counts) + Counter(
        range(100, 100 + 60_000 - sum(frequent_id_counts.values()))
    )
    rows = [make_event(id, None, 5) for id in true_counts.elements()] + [
        make_event(None, 0)
    ] * 5000
    random.Random(1).shuffle(rows)
    for part in range(3):
        add_rows(
            data_dir, error_events=rows[part::6], late_error_events=rows[part + 3 :: 6]
        )
    add_rows(data_dir, error_events=[make_event(1, 60)])

    *first_hour_rows, second_hour_row = collect_sorted(
        events.approx_heavy_ids(spark, str(data_dir))
    )

    assert second_hour_row == (timestamp_at(hours=1), 1, 1, 1)
    assert {id for _, id, _, _ in first_hour_rows} - {8} == {7, -1, 2**62}
    for _, id, estimate, hourly_total in first_hour_rows:
        assert hourly_total == 60_000
        assert abs(estimate - true_counts[id]) <= 0.005 * hourly_total


def test_delay_quantiles(spark, data_dir):
    rng = random.Random(2)
    delays = [int(rng.lognormvariate(15, 3)) - 10**6 for _ in range(40_000)] + [
        0
    ] * 20_000
    rows = [
        make_event(1, 0) | {"event_time": timestamp_at() - timedelta(microseconds=us)}
        for us in delays
    ]
    for part in range(4):
        add_rows(data_dir, input_table=rows[part::4])
    add_rows(
        data_dir,
        login_events=[make_event(1, 0, 1)],
        error_events=[make_event(1, None, 0)],
    )
    add_rows(data_dir, late_login_events=[], late_error_events=[])

    input_stats, login_stats = collect_sorted(
        events.approx_lateness_quantiles(spark, str(data_dir))
    )

    assert login_stats == (
        "login_events",
        timestamp_at(),
        1,
        60_000_000,
        60_000_000,
        60_000_000,
    )
    assert input_stats[:3] == ("input_table", timestamp_at(), len(delays))
    for estimate, quantile in zip(input_stats[3:], (0.5, 0.9, 0.99), strict=True):
        assert_within_rank_error(estimate, delays, quantile, error=0.001)


def test_duration_percentiles_ignore_duplicates_and_idle_batches(spark, data_dir):
    rng = random.Random(3)
    durations = [int(rng.paretovariate(1.2) * 100) for _ in range(12_000)]
    rows = [
        make_report("run", batch_id, batch_duration_ms=ms)
        for batch_id, ms in enumerate(durations)
    ]
    rows += [rows[0]] * 6000 + [
        make_report("run", -1, num_input_rows=0, batch_duration_ms=10**9)
    ]
    for part in range(4):
        add_rows(data_dir, stream_progress=rows[part::4])

    (result,) = collect_sorted(health.approx_duration_percentiles(spark, str(data_dir)))

    query_name, batch_count, *estimates, max_duration = result
    assert (query_name, batch_count, max_duration) == (
        None,
        len(durations),
        max(durations),
    )
    for estimate, quantile in zip(estimates, (0.5, 0.95, 0.99), strict=True):
        assert_within_rank_error(estimate, durations, quantile, error=0.01)


@pytest.mark.parametrize("partitions", [4, 200])
def test_predicted_partition_skew_matches_actual_shuffle(
    spark, awkward_data, partitions
):
    events_df = read_table(spark, awkward_data, "input_table")
    shuffled_df = events_df.select(event_window(), "id", "arrived_at").repartition(
        partitions, "window", "id"
    )
    counts_by_minute = defaultdict(Counter)
    for row in records(
        shuffled_df.select("arrived_at", spark_partition_id().alias("partition"))
    ):
        counts_by_minute[row["arrived_at"].replace(second=0, microsecond=0)][
            row["partition"]
        ] += 1

    predicted_df = measure_partition_skew(events_df, [partitions])

    assert collect_sorted(
        predicted_df.select("arrival_minute", "empty_partitions", "max_rows", "skew")
    ) == [
        (
            minute,
            partitions - len(counts),
            max_rows,
            pytest.approx(max_rows * partitions / counts.total()),
        )
        for minute, counts in sorted(counts_by_minute.items())
        for max_rows in [max(counts.values())]
    ]
