"""Tests that the skew-resistant operators match naive single-machine implementations."""

from __future__ import annotations

import math
import random
from collections import Counter
from datetime import timedelta
from itertools import pairwise, takewhile

import pytest
from hypothesis import Phase, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from streamgauge.operators.asof import asof_join
from streamgauge.operators.graph import find_nearest_seeds
from streamgauge.operators.lookup import find_hot_keys, lookup_join, add_salt
from streamgauge.operators.merge import get_latest_per_key
from streamgauge.operators.ordered import (
    First,
    GroupTotal,
    Ordering,
    Previous,
    IncreasesSinceReset,
    RunningMax,
    RunningSum,
    StreakStart,
)
from streamgauge.operators.ranks import median_durations, percentile, with_ranks
from streamgauge.sources.tables import create_small_df
from tests.support.tables import timestamp_at, records, collect_sorted

# Every example is a Spark job, so shrinking a failure would take minutes.
few_examples = settings(
    max_examples=6, deadline=None, derandomize=True, phases=[Phase.generate]
)

places = st.tuples(st.sampled_from("ab"), st.integers(-20, 20))
timelines = st.dictionaries(
    places, st.none() | st.integers(-2, 2), min_size=15, max_size=50
)


def compute_expected_measures(row: dict, rows: list[dict]) -> dict:
    group = sorted(
        (r for r in rows if r["key"] == row["key"]), key=lambda r: r["place"]
    )
    window_rows = [r for r in group if r["place"] <= row["place"]]
    prior_values = [r["value"] for r in window_rows[:-1] if r["value"] is not None]
    deltas = [curr["amount"] - prev["amount"] for prev, curr in pairwise(window_rows)]
    increases = [
        delta > 0 for delta in takewhile(lambda delta: delta >= 0, reversed(deltas))
    ]
    streak_rows = takewhile(lambda r: r["label"] == row["label"], reversed(window_rows))
    return {
        "previous": prior_values[-1] if prior_values else None,
        "first": group[0]["amount"],
        "peak": max(r["amount"] for r in window_rows),
        "earlier_peak": max(prior_values, default=None),
        "running": sum(r["amount"] for r in window_rows),
        "total": sum(r["amount"] for r in group),
        "streak": {"rises": sum(increases), "rose": any(increases[:1])},
        "stretch": min(r["place"] for r in streak_rows),
    }


@pytest.mark.parametrize("only_cut", [None, "a"])
@few_examples
@given(timeline=timelines, chunk_width=st.sampled_from([3, 1, 7, 100]))
def test_chunked_measures_match_unchunked_reference(
    spark, only_cut, timeline, chunk_width
):
    rows = [
        {
            "key": key,
            "place": pos,
            "value": value,
            "amount": value or 0,
            "label": bool(value),
        }
        for (key, pos), value in timeline.items()
    ]
    schema = "key string, place bigint, value bigint, amount bigint, label boolean"
    df = create_small_df(spark, rows, schema)
    value = col("value")
    amount = col("amount")
    result_df = Ordering(("key",), ("place",), chunk_width).scan(
        df,
        census=df.filter(col("key") == only_cut) if only_cut else None,
        previous=Previous(value),
        first=First(amount),
        peak=RunningMax(amount),
        earlier_peak=RunningMax(value, strictly_before=True),
        running=RunningSum(amount),
        total=GroupTotal(amount),
        streak=IncreasesSinceReset(amount, head_start=lit(None)),
        stretch=StreakStart(col("label"), col("place")),
    )

    rows.sort(key=lambda row: (row["key"], row["place"]))
    expected = [row | compute_expected_measures(row, rows) for row in rows]
    assert records(result_df.orderBy("key", "place")) == expected


@few_examples
@given(values=st.lists(st.integers(-30, 30), min_size=1, max_size=120))
def test_percentiles_are_exact(spark, values):
    counts = [
        {"key": 0, "value": value, "weight": n} for value, n in Counter(values).items()
    ]
    histogram_df = create_small_df(
        spark, counts, "key int, value bigint, weight bigint"
    )
    median = median_durations(histogram_df, ["key"], "value", "median").first().median
    percentiles_df = with_ranks(histogram_df, ["key"], "value", chunk_width=4).agg(
        *(percentile("value", percent) for percent in (50, 95, 100))
    )

    ranks = [math.ceil(len(values) * percent / 100) for percent in (50, 50, 95, 100)]
    assert [median, *percentiles_df.first()] == [
        sorted(values)[rank - 1] for rank in ranks
    ]


@pytest.fixture
def lopsided(spark):
    """Return a skewed DataFrame of 9,000 rows: a third with key 7 and a third with a null key."""
    bucket = col("id") % 3
    key = when(bucket == 0, 7).when(bucket == 1, col("id") + 100)
    return spark.range(9000).withColumn("key", key)


def test_salting_splits_hot_keys_into_buckets_smaller_than_a_partition(lopsided):
    hot_keys_df = find_hot_keys(lopsided, "key", partitions=20)
    buckets_df = (
        add_salt(lopsided, hot_keys_df, ["id"], "salt").groupBy("key", "salt").count()
    )

    assert [key for key, _ in collect_sorted(hot_keys_df)] == [None, 7]
    assert buckets_df.agg(F.max("count")).first()[0] < 9000 / 20


@pytest.mark.parametrize("how", ["left", "inner"])
@pytest.mark.parametrize("census", [None, "key = 104", "false"])
def test_salted_lookup_matches_plain_join(
    spark, nothing_fits_broadcast, lopsided, how, census
):
    lookup_df = spark.range(7, 500).select(
        col("id").alias("key"), (-col("id")).alias("found")
    )
    sample_df = lopsided.filter(census) if census else None
    joined_df = lookup_join(
        lopsided, lookup_df, "key", spread_by=["id"], how=how, census=sample_df
    )

    assert collect_sorted(joined_df) == collect_sorted(
        lopsided.join(lookup_df, "key", how)
    )


@pytest.mark.parametrize(
    "tolerance", [timedelta(minutes=30), timedelta(minutes=7, microseconds=1)]
)
def test_asof_join_selects_latest_sample_within_tolerance(spark, tolerance):
    rng = random.Random(3)

    def make_random_row() -> dict:
        ts = timestamp_at(
            minutes=rng.randrange(150), microseconds=rng.choice([0, 0, 1, -1])
        )
        return {"key": rng.choice([1, 1, 2, None]), "ts": ts}

    samples = [make_random_row() | {"value": rng.randrange(100)} for _ in range(12)]
    samples.append(samples[0] | {"value": 100})
    rows = [make_random_row() for _ in range(200)]
    for offset in (timedelta(0), timedelta(microseconds=1), -tolerance):
        rows += [{"key": s["key"], "ts": s["ts"] + tolerance + offset} for s in samples]

    joined_df = asof_join(
        create_small_df(spark, rows, "key int, ts timestamp"),
        create_small_df(spark, samples, "key int, ts timestamp, value int"),
        "key",
        "ts",
        "value",
        tolerance,
    )

    def compute_expected_row(row: dict) -> tuple:
        group = [
            s for s in samples if row["key"] is not None and s["key"] == row["key"]
        ]
        matches = [
            (s["ts"], s["value"])
            for s in group
            if row["ts"] - tolerance <= s["ts"] <= row["ts"]
        ]
        return row["key"], row["ts"], max(matches)[1] if matches else None

    assert Counter(collect_sorted(joined_df)) == Counter(
        map(compute_expected_row, rows)
    )


def test_latest_per_key_returns_whole_row_including_nulls(spark):
    rows = [
        {"key": None, "version": 1, "note": "old"},
        {"key": None, "version": 2, "note": None},
        {"key": 1, "version": None, "note": "unversioned"},
        {"key": 1, "version": -5, "note": "versioned"},
    ]
    versions_df = create_small_df(spark, rows, "key int, version int, note string")

    latest_df = get_latest_per_key(versions_df, ["key"], ["version"])
    assert collect_sorted(latest_df) == [(None, 2, None), (1, -5, "versioned")]


def compute_expected_distances(edges: list[tuple], seeds: list[int]) -> list[tuple]:
    nearest = {seed: (0, seed) for seed in seeds}
    for _ in edges:
        for source, target in edges:
            if source in nearest:
                candidate = (nearest[source][0] + 1, nearest[source][1])
                nearest[target] = min(nearest.get(target, candidate), candidate)
    return sorted((node, *distance) for node, distance in nearest.items())


def test_nearest_seeds_handles_long_chains_cycles_shortcuts_and_ties(spark):
    chain = [(node, node + 1) for node in range(60)]
    cycles = [(60, 5), (9, 9), (70, 71), (71, 70)]
    shortcuts = [(3, 40), (3, 40), (100, 1), (99, 20)]
    edges = chain + cycles + shortcuts
    seeds = [0, 100, 200]

    edge_rows = [{"source": source, "target": target} for source, target in edges]
    result_df = find_nearest_seeds(
        create_small_df(spark, edge_rows, "source int, target int"),
        create_small_df(
            spark,
            [{"node": seed, "seed": seed} for seed in seeds],
            "node int, seed int",
        ),
        plain_steps=0,
    )
    assert collect_sorted(result_df) == compute_expected_distances(edges, seeds)
