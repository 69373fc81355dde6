"""Hot key detection and shuffle skew analysis for the event tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    col,
    count,
    desc,
    explode,
    inline,
    isnotnull,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from streamgauge.functions.clock import HOUR, MINUTE, floor_timestamp
from streamgauge.operators.ranks import top_n_per_group
from streamgauge.operators.windows import with_window_start, window_end, window_start
from streamgauge.sources.schemas import BASE_TABLE, ERROR_TABLES, EVENT_TABLES
from streamgauge.sources.tables import read_table, read_tables

PARTITION_COUNTS = (4, 8, 200)

# A frequent-items sketch of this size has an error bound below 0.1% of the input row count.
TRACKED_IDS = 3_000
SKETCH_MARGIN = 0.0025

# At worst, about one in this many non-hot ids hashes to the same bucket as a hot id.
BUCKETS_PER_HOT_ID = 128


def rank_ids(events: DataFrame, top_n: int = 3) -> DataFrame:
    """Return the top N ids by event count per minute, with their share of that minute's events."""
    counts = (
        with_window_start(events.filter(isnotnull("id"))).groupBy("start", "id").count()
    )
    totals = counts.groupBy("start").agg(F.sum("count").alias("window_rows"))
    top_ids = top_n_per_group(counts, ["start"], [desc("count"), "id"], top_n)
    share = (col("count") / col("window_rows")).alias("share")
    return top_ids.join(totals, "start").select("start", "place", "id", "count", share)


def top_ids_per_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the three ids with the most errors in every minute."""
    return rank_ids(read_tables(spark, data_dir, ERROR_TABLES))


def _filter_hot_id_candidates(events: DataFrame, share_denominator: int) -> DataFrame:
    """Filter to events whose id may be hot, adding their table's row count as ``table_rows``.

    Rows are counted in a fixed number of hash buckets. A bucket's count is an upper bound for each
    of its ids, so there are no false negatives. At most ``share_denominator`` buckets per table
    are broadcast.
    """
    bucket = pmod(xxhash64("id"), lit(max(share_denominator, 1) * BUCKETS_PER_HOT_ID))
    hot_buckets = (
        events.groupBy(
            col("table_name").alias("heavy_table"), bucket.alias("heavy_cell")
        )
        .count()
        .withColumn(
            "table_rows", F.sum("count").over(Window.partitionBy("heavy_table"))
        )
        .filter(col("count") * share_denominator >= col("table_rows"))
    )
    join_condition = (col("table_name") == col("heavy_table")) & (
        bucket == col("heavy_cell")
    )
    df = events.select("table_name", "id", "event_time")
    return df.join(broadcast(hot_buckets), join_condition).select(
        *df.columns, "table_rows"
    )


def find_hot_ids(events: DataFrame, share_denominator: int = 200) -> DataFrame:
    """Return ids with at least ``1 / share_denominator`` of their table's rows, and their peak minute."""
    start, row_count = col("start"), col("count")
    peak_sort_key = struct((-row_count).alias("negated_rows"), start)
    return (
        _filter_hot_id_candidates(events, share_denominator)
        .groupBy("table_name", "table_rows", "id", window_start().alias("start"))
        .count()
        .groupBy("table_name", "table_rows", "id")
        .agg(
            F.sum(row_count).alias("row_count"),
            F.min(when(start.isNotNull(), peak_sort_key)).alias("peak"),
        )
        .filter(col("row_count") * share_denominator >= col("table_rows"))
        .select(
            "table_name",
            "id",
            "row_count",
            (col("row_count") / col("table_rows")).alias("share"),
            col("peak.start").alias("peak_start"),
            (-col("peak.negated_rows")).alias("peak_rows"),
        )
    )


def hot_key_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ids, null included, that would skew a shuffle by id in each event table."""
    return find_hot_ids(read_tables(spark, data_dir, EVENT_TABLES))


def estimate_heavy_hitters(events: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Return all ids with at least ``min_share`` of an arrival hour's rows.

    Ids just below the threshold may also be included. A single pass builds a fixed-size sketch
    per hour, so shuffle size is independent of id cardinality.
    """
    threshold = min_share - SKETCH_MARGIN
    top_ids = call_function(
        "approx_top_k", col("id"), lit(int(1 / threshold) * 2), lit(TRACKED_IDS)
    )
    return (
        events.filter(isnotnull("id"))
        .groupBy(floor_timestamp("arrived_at", HOUR).alias("arrival_hour"))
        .agg(top_ids.alias("leaders"), count("*").alias("hour_rows"))
        .select(
            "arrival_hour", inline("leaders").alias("id", "approx_rows"), "hour_rows"
        )
        .filter(col("approx_rows") >= col("hour_rows") * threshold)
    )


def approx_heavy_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ids that account for at least 1% of each hour's errors, with approximate counts."""
    return estimate_heavy_hitters(read_tables(spark, data_dir, ERROR_TABLES))


def measure_partition_skew(
    events: DataFrame, partition_counts: Sequence[int] = PARTITION_COUNTS
) -> DataFrame:
    """Measure the windowed count's key distribution across shuffle partitions per arrival minute.

    Keys are assigned with the same hash function as Spark's shuffle. ``skew`` is the ratio of the
    largest partition's row count to the mean across all partitions.
    """
    arrival_minute = floor_timestamp("arrived_at", MINUTE).alias("arrival_minute")
    key_hash = F.hash(struct("start", window_end("start")), "id")
    partition_stats = (
        with_window_start(events)
        .groupBy(arrival_minute, "start", "id")
        .count()
        .withColumn("partition_count", explode(lit(list(partition_counts))))
        .groupBy("arrival_minute", "partition_count", pmod(key_hash, "partition_count"))
        .agg(count("*").alias("keys"), F.sum("count").alias("rows"))
    )
    return (
        partition_stats.groupBy("arrival_minute", "partition_count")
        .agg(
            F.sum("keys").alias("key_count"),
            F.sum("rows").alias("row_count"),
            (col("partition_count") - count("*")).alias("empty_partitions"),
            F.max("rows").alias("max_rows"),
        )
        .withColumn("skew", col("max_rows") * col("partition_count") / col("row_count"))
    )


def partition_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report empty shuffle partitions per minute of input for 4, 8 and 200 partitions."""
    return measure_partition_skew(read_table(spark, data_dir, BASE_TABLE))
