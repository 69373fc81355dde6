"""Event lateness reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    isnotnull,
    percentile_approx,
    when,
)

from streamgauge.functions.clock import (
    DAY,
    HOUR,
    MINUTE,
    SECOND,
    floor_timestamp,
    to_micros,
    micros_between,
)
from streamgauge.operators.ranks import percentile, with_ranks
from streamgauge.operators.windows import WATERMARK_DELAY, with_window_start, window_end
from streamgauge.sources.schemas import ERROR_TABLES, EVENT_TABLES
from streamgauge.sources.tables import read_tables

# Exclusive upper bound of each delay bucket, in microseconds.
DELAY_BUCKETS = {
    "ahead": 0,
    "under_1m": to_micros(MINUTE),
    "under_10m": to_micros(10 * MINUTE),
    "under_1h": to_micros(HOUR),
    "under_1d": to_micros(DAY),
}

# Limits the rank error of percentile_approx to 1 in 10,000 rows.
QUANTILE_ACCURACY = 10_000


def delay_us() -> Column:
    """Return the arrival delay in microseconds, which can be negative due to sender clock skew."""
    return micros_between("event_time", "arrived_at")


def profile_delays(events: DataFrame) -> DataFrame:
    """Count rows and inserts per table and delay bucket."""
    bucket = when(delay_us().isNull(), "unknown")
    for name, upper_bound in DELAY_BUCKETS.items():
        bucket = bucket.when(delay_us() < upper_bound, name)
    bucket_stats = events.groupBy(
        "table_name", bucket.otherwise("day_or_more").alias("band")
    ).agg(
        count("*").alias("row_count"),
        count_distinct("arrived_at").alias("insert_count"),
        F.max(delay_us()).alias("max_delay_us"),
    )
    share = col("row_count") / F.sum("row_count").over(Window.partitionBy("table_name"))
    return bucket_stats.select(
        "table_name",
        "band",
        "row_count",
        "insert_count",
        share.alias("share"),
        "max_delay_us",
    )


def lateness_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each event table's arrival delay distribution, from early to over a day late."""
    return profile_delays(read_tables(spark, data_dir, EVENT_TABLES))


def estimate_delay_quantiles(events: DataFrame) -> DataFrame:
    """Compute the approximate p50, p90 and p99 delay per table and arrival hour."""
    quantiles = percentile_approx(delay_us(), [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (
        events.filter(isnotnull("event_time"))
        .groupBy(
            "table_name", floor_timestamp("arrived_at", HOUR).alias("arrival_hour")
        )
        .agg(
            count("*").alias("row_count"),
            quantiles[0].alias("p50_us"),
            quantiles[1].alias("p90_us"),
            quantiles[2].alias("p99_us"),
        )
    )


def approx_lateness_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the watermark delay needed to cover 50%, 90% and 99% of each hour's rows."""
    return estimate_delay_quantiles(read_tables(spark, data_dir, EVENT_TABLES))


def measure_window_completion(events: DataFrame) -> DataFrame:
    """Compute the exact time from each window's end until 50%, 99% and all of its rows arrived."""
    wait_us = micros_between(window_end("start"), "arrived_at").alias("wait_us")
    wait_counts = (
        with_window_start(events)
        .groupBy("start", wait_us)
        .agg(count("*").alias("weight"))
    )
    on_time_rows = when(
        col("wait_us") <= to_micros(WATERMARK_DELAY), col("weight")
    ).otherwise(0)
    return (
        with_ranks(wait_counts, ["start"], "wait_us", chunk_width=to_micros(5 * SECOND))
        .groupBy("start")
        .agg(
            F.sum("weight").alias("row_count"),
            percentile("wait_us", 50).alias("p50_wait_us"),
            percentile("wait_us", 99).alias("p99_wait_us"),
            F.max("wait_us").alias("max_wait_us"),
            (F.sum(on_time_rows) / F.sum("weight")).alias("share_in_10m"),
        )
    )


def window_settle_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how long after each one-minute window its error count is nearly and fully complete."""
    return measure_window_completion(read_tables(spark, data_dir, ERROR_TABLES))
