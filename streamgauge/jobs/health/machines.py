"""Resource utilization reports for the cluster nodes that run streams."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bitwise_not,
    col,
    count,
    count_if,
    isnotnull,
    lit,
    max_by,
    min_by,
    stack,
    struct,
    try_divide,
    unix_micros,
    when,
)

from streamgauge.functions.clock import HOUR, MINUTE, floor_timestamp, hours_between
from streamgauge.functions.numbers import regression_slope
from streamgauge.functions.progress import batch_end, state_rows
from streamgauge.operators.asof import asof_join
from streamgauge.operators.lookup import lookup_join
from streamgauge.operators.ordered import (
    First,
    GroupTotal,
    Ordering,
    Previous,
    RunningSum,
)
from streamgauge.sources.tables import read_table, union_all
from streamgauge.sources.telemetry import (
    deduplicate_reports,
    get_valid_readings,
    with_run_columns,
)
from streamgauge.sources.workspace import materialize

BUSY_CPU_PCT = 80
MIN_TREND_SAMPLES = 6
MAX_HEAP_READING_AGE = timedelta(minutes=30)

# Maps each counter in the load heatmap to the output column for its hourly increase.
COUNTER_COLUMNS = {"net_in_bytes": "net_bytes", "gc_time_ms": "gc_ms"}

_SAMPLE_ORDER = Ordering(("node_id", "metric"), ("sampled_at",), MINUTE)
_CLUSTER_TIME = Ordering(("cluster_id",), ("ts",), MINUTE)


def find_growing_gauges(metrics: DataFrame) -> DataFrame:
    """Compute the trend of each node's gauge metrics.

    A gauge is ``growing`` if the minimum of the last third of its readings exceeds the maximum of
    the first third. This filters out noise and the sawtooth pattern of garbage collection.
    """
    readings = get_valid_readings(metrics.filter(~col("is_counter")))
    numbered_readings = _SAMPLE_ORDER.scan(
        readings,
        census=metrics,
        number=RunningSum(lit(1)),
        samples=GroupTotal(lit(1)),
        origin=First(col("sampled_at")),
    )
    elapsed_hours = hours_between("origin", "sampled_at")
    reading = col("reading")
    row_number = col("number")
    sample_count = col("samples")
    first_third = when(row_number * 3 <= sample_count, reading)
    last_third = when((sample_count - row_number + 1) * 3 <= sample_count, reading)
    return (
        numbered_readings.filter(sample_count >= MIN_TREND_SAMPLES)
        .groupBy("node_id", "metric")
        .agg(
            count("*").alias("samples"),
            min_by(reading, row_number).alias("first_reading"),
            max_by(reading, row_number).alias("last_reading"),
            regression_slope(reading, elapsed_hours, negligible=1e-6).alias(
                "slope_per_hour"
            ),
            (F.min(last_third) > F.max(first_third)).alias("growing"),
        )
    )


def resource_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect sustained growth in node gauge metrics."""
    return find_growing_gauges(read_table(spark, data_dir, "node_metrics"))


def find_bottlenecks(metrics: DataFrame, nodes: DataFrame) -> DataFrame:
    """Compute each role's mean CPU load per cluster and hour, and flag the mostly busy roles."""
    hourly_cpu = (
        get_valid_readings(metrics.filter(col("metric") == "cpu_pct"))
        .groupBy("node_id", _hour_start())
        .agg(
            F.sum("reading").alias("load"),
            count("*").alias("samples"),
            count_if(col("reading") >= BUSY_CPU_PCT).alias("busy_samples"),
        )
    )
    node_roles = nodes.filter(col("node_role").isin("driver", "worker"))

    def sum_for_role(role: str, column: str) -> Column:
        return F.sum(when(col("node_role") == role, col(column)))

    def is_busy(role: str) -> Column:
        return sum_for_role(role, "busy_samples") * 2 > sum_for_role(role, "samples")

    bottleneck = (
        when(is_busy("driver") & is_busy("worker"), "both")
        .when(is_busy("driver"), "driver")
        .when(is_busy("worker"), "workers")
        .otherwise("neither")
    )
    return (
        hourly_cpu.join(node_roles, "node_id")
        .groupBy("cluster_id", "hour_start")
        .agg(
            (sum_for_role("driver", "load") / sum_for_role("driver", "samples")).alias(
                "driver_cpu"
            ),
            (sum_for_role("worker", "load") / sum_for_role("worker", "samples")).alias(
                "worker_cpu"
            ),
            bottleneck.alias("bound_by"),
        )
    )


def driver_or_worker_bound(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether the driver or the workers are the bottleneck for each cluster and hour."""
    return find_bottlenecks(
        read_table(spark, data_dir, "node_metrics"),
        read_table(spark, data_dir, "cluster_nodes"),
    )


def summarize_hourly_load(metrics: DataFrame, nodes: DataFrame) -> DataFrame:
    """Aggregate CPU load, heap usage, and network and GC counter deltas per node and hour.

    A decrease in a counter is treated as a reset, so the delta is the full new reading.
    """
    reading = col("reading")
    previous = col("previous")
    is_tracked_counter = col("metric").isin(*COUNTER_COLUMNS)
    counters = get_valid_readings(metrics.filter(is_tracked_counter))
    lagged_counters = _SAMPLE_ORDER.scan(
        counters, census=metrics, previous=Previous(reading)
    )
    deltas = lagged_counters.withColumn(
        "reading", when(reading < previous, reading).otherwise(reading - previous)
    )

    def get_reading(metric: str) -> Column:
        return when(col("metric") == metric, reading)

    hourly_load = (
        union_all(
            [
                get_valid_readings(metrics.filter(~is_tracked_counter)),
                deltas.drop("previous"),
            ]
        )
        .groupBy("node_id", _hour_start())
        .agg(
            avg(get_reading("cpu_pct")).alias("mean_cpu"),
            F.max(get_reading("heap_used_bytes")).alias("peak_heap"),
            *(
                F.sum(get_reading(metric)).alias(column)
                for metric, column in COUNTER_COLUMNS.items()
            ),
        )
    )
    return hourly_load.join(nodes, "node_id", "left").select(
        "node_id",
        "hour_start",
        "mean_cpu",
        try_divide("peak_heap", "memory_bytes").alias("heap_share"),
        *COUNTER_COLUMNS.values(),
    )


def node_load_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the hourly node load heatmap from gauges and from counters that may reset."""
    return summarize_hourly_load(
        read_table(spark, data_dir, "node_metrics"),
        read_table(spark, data_dir, "cluster_nodes"),
    )


def attach_heap_readings(
    progress: DataFrame, runs: DataFrame, nodes: DataFrame, metrics: DataFrame
) -> DataFrame:
    """As-of join each progress report to its cluster's latest driver heap reading, if recent."""
    drivers = nodes.filter(col("node_role") == "driver").select("node_id", "cluster_id")
    heap_metrics = metrics.filter(col("metric") == "heap_used_bytes")
    # Bitwise NOT reverses the order, so timestamp ties resolve to the lowest node ID.
    sample = struct(bitwise_not("node_id").alias("node_rank"), "sampled_at", "reading")
    heap_samples = lookup_join(
        get_valid_readings(heap_metrics),
        drivers,
        "node_id",
        spread_by=["sampled_at"],
        how="inner",
        census=heap_metrics,
    ).select("cluster_id", col("sampled_at").alias("ts"), sample.alias("sample"))

    reports = deduplicate_reports(progress, "ts", state_rows=state_rows())
    reports_with_cluster = materialize(
        with_run_columns(reports, runs.select("run_id", "cluster_id"), progress)
    )
    joined = asof_join(
        reports_with_cluster,
        heap_samples,
        "cluster_id",
        "ts",
        "sample",
        MAX_HEAP_READING_AGE,
    )
    return joined.select(
        *reports.columns,
        bitwise_not("sample.node_rank").alias("node_id"),
        "sample.sampled_at",
        col("sample.reading").alias("heap_bytes"),
    )


def batch_driver_memory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each batch's state size with the latest heap reading from its cluster's driver."""
    tables = ("stream_progress", "stream_runs", "cluster_nodes", "node_metrics")
    return attach_heap_readings(*(read_table(spark, data_dir, name) for name in tables))


def measure_batch_concurrency(progress: DataFrame, runs: DataFrame) -> DataFrame:
    """Compute peak batch concurrency, busy time and overlap time per cluster.

    Uses a sweep line (+1 at each batch start, -1 at each end) to avoid a self-join.
    """
    nonzero_duration_reports = progress.filter(col("batch_duration_ms") > 0)
    run_clusters = runs.filter(isnotnull("cluster_id")).select("run_id", "cluster_id")
    start_and_end = stack(lit(2), "ts", lit(1), "end", lit(-1))
    reports = deduplicate_reports(nonzero_duration_reports, "ts", end=batch_end())
    batches = materialize(
        with_run_columns(reports, run_clusters, progress, "inner").select(
            "cluster_id", "ts", "end"
        )
    )
    deltas = (
        batches.select("cluster_id", start_and_end.alias("ts", "step"))
        .groupBy("cluster_id", "ts")
        .agg(F.sum("step").alias("change"), count_if(col("step") > 0).alias("starts"))
    )
    active, delta = col("active"), col("change")

    def sum_active_time(min_active: int) -> Column:
        """Compute the time with at least ``min_active`` batches as sum(ends) - sum(starts)."""
        sign = (active - delta >= min_active).cast("int") - (active >= min_active).cast(
            "int"
        )
        return F.sum((unix_micros("ts") * sign).cast("decimal(28,0)")).cast("bigint")

    return (
        _CLUSTER_TIME.scan(deltas, census=batches, active=RunningSum(delta))
        .groupBy("cluster_id")
        .agg(
            F.sum("starts").alias("batches"),
            F.max(active).alias("peak_active"),
            min_by("ts", struct(-active, "ts")).alias("peak_at"),
            sum_active_time(1).alias("busy_us"),
            sum_active_time(2).alias("shared_us"),
        )
    )


def cluster_batch_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure contention between the batches of streams that share a cluster."""
    return measure_batch_concurrency(
        read_table(spark, data_dir, "stream_progress"),
        read_table(spark, data_dir, "stream_runs"),
    )


def _hour_start() -> Column:
    return floor_timestamp("sampled_at", HOUR).alias("hour_start")
