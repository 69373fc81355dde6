"""Reports on streaming state size and unbounded state growth."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    floor,
    isnotnull,
    max_by,
    min_by,
    posexplode,
    size,
    timestamp_seconds,
    try_divide,
    unix_seconds,
    when,
)

from streamgauge.functions.clock import hours_between
from streamgauge.functions.numbers import sum_or_zero, regression_slope
from streamgauge.functions.progress import state_rows, sum_state_metric
from streamgauge.operators.ordered import First, Previous
from streamgauge.sources.tables import read_table
from streamgauge.sources.telemetry import (
    BATCH_ORDER,
    deduplicate_reports,
    with_cluster_size,
)

MIN_STATE_INCREASES = 10
MIN_FORECAST_POINTS = 5


def summarize_operators(progress: DataFrame) -> DataFrame:
    """Aggregate latest and peak size, evictions and drops per run and state operator (1-based)."""
    operator_metrics = (
        deduplicate_reports(
            progress.filter(size("state_operators") > 0), "state_operators"
        )
        .select(
            "run_id", "batch_id", posexplode("state_operators").alias("index", "entry")
        )
        .filter(isnotnull("entry"))
        .select(
            "run_id", "batch_id", (col("index") + 1).alias("operator_no"), "entry.*"
        )
    )
    return operator_metrics.groupBy("run_id", "operator_no").agg(
        max_by("operator_name", "batch_id").alias("operator_name"),
        count("*").alias("batches"),
        max_by("num_rows_total", "batch_id").alias("last_rows"),
        max_by("memory_used_bytes", "batch_id").alias("last_bytes"),
        F.max("num_rows_total").alias("peak_rows"),
        F.max("memory_used_bytes").alias("peak_bytes"),
        F.sum("num_rows_removed").alias("removed_rows"),
        F.sum("num_rows_dropped_by_watermark").alias("dropped_rows"),
    )


def state_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report keys, memory, evictions and watermark drops for each run's stateful operators."""
    return summarize_operators(read_table(spark, data_dir, "stream_progress"))


def count_state_increases() -> Column:
    """Return an aggregate counting batches where ``state_rows`` is above ``previous_rows``."""
    return count_if(col("state_rows") > col("previous_rows"))


def count_state_decreases() -> Column:
    """Return an aggregate counting batches where ``state_rows`` is below ``previous_rows``."""
    return count_if(col("state_rows") < col("previous_rows"))


def is_growing() -> Column:
    """Return an aggregate that is true if state size increased repeatedly and never decreased."""
    return (count_state_increases() >= MIN_STATE_INCREASES) & (
        count_state_decreases() == 0
    )


def measure_state_growth(progress: DataFrame) -> DataFrame:
    """Compute each stateful run's growth in keys per batch, with increase and decrease counts."""
    state_sizes = deduplicate_reports(progress, state_rows=state_rows()).dropna(
        subset="state_rows"
    )
    state_size = col("state_rows")
    batch_id = col("batch_id")
    return (
        BATCH_ORDER.scan(
            state_sizes, previous_rows=Previous(state_size), origin=First(batch_id)
        )
        .groupBy("run_id")
        .agg(
            count("*").alias("batches"),
            min_by(state_size, batch_id).alias("first_rows"),
            max_by(state_size, batch_id).alias("last_rows"),
            regression_slope(
                state_size, batch_id - col("origin"), negligible=1e-6
            ).alias("slope"),
            count_state_increases().alias("rises"),
            count_state_decreases().alias("falls"),
            try_divide(count_state_increases(), count("*") - 1).alias("rising_share"),
            is_growing().alias("growing"),
        )
        .filter(col("batches") >= 2)
    )


def state_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs with sustained state growth."""
    return measure_state_growth(read_table(spark, data_dir, "stream_progress"))


def measure_write_amplification(progress: DataFrame, runs: DataFrame) -> DataFrame:
    """Compute output growth and rows written per updated row for each complete-mode run."""
    reports = deduplicate_reports(
        progress.filter(col("sink.num_output_rows") > 0),
        output_rows=col("sink.num_output_rows"),
        changed=sum_state_metric("num_rows_updated"),
    )
    totals = reports.groupBy("run_id").agg(
        count("*").alias("batches"),
        min_by("output_rows", "batch_id").alias("first_output"),
        max_by("output_rows", "batch_id").alias("last_output"),
        F.sum("output_rows").alias("written_rows"),
        sum_or_zero("changed").alias("changed_rows"),
        try_divide(F.sum("output_rows"), F.sum("changed")).alias("rewrite_factor"),
    )
    return totals.join(
        runs.filter(col("output_mode") == "complete"), "run_id", "left_semi"
    )


def complete_output_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report output growth and write amplification for complete-mode streams."""
    return measure_write_amplification(
        read_table(spark, data_dir, "stream_progress"),
        read_table(spark, data_dir, "stream_runs"),
    )


def hours_until_full(used_bytes: Column, bytes_per_hour: Column) -> Column:
    """Return the hours until state size reaches ``memory_bytes``, or null if it is not growing."""
    free_bytes = col("memory_bytes") - used_bytes
    hours = when(free_bytes <= 0, 0.0).otherwise(free_bytes / bytes_per_hour)
    return when(bytes_per_hour > 0, hours)


def forecast_exhaustion(
    progress: DataFrame, runs: DataFrame, nodes: DataFrame
) -> DataFrame:
    """Fit a linear trend to each run's state memory usage and extrapolate to cluster capacity."""
    state_sizes = deduplicate_reports(
        progress, "ts", size=sum_state_metric("memory_used_bytes")
    )
    mean_ts = progress.agg(timestamp_seconds(floor(avg(unix_seconds("ts"))))).scalar()
    trends = (
        state_sizes.dropna(subset="size")
        .withColumn("hours", hours_between(mean_ts, "ts"))
        .groupBy("run_id")
        .agg(
            count_distinct("ts").alias("instants"),
            max_by("size", "batch_id").alias("last_bytes"),
            regression_slope(col("size"), col("hours"), negligible=1.0).alias(
                "bytes_per_hour"
            ),
        )
        .filter(col("instants") >= MIN_FORECAST_POINTS)
        .join(runs.select("run_id", "cluster_id"), "run_id", "left")
    )
    return with_cluster_size(trends, nodes, runs).select(
        "run_id",
        "last_bytes",
        "bytes_per_hour",
        col("memory_bytes").alias("capacity_bytes"),
        hours_until_full(col("last_bytes"), col("bytes_per_hour")).alias("hours_left"),
    )


def state_exhaustion_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast how many hours remain until each run's state fills its cluster's memory."""
    return forecast_exhaustion(
        read_table(spark, data_dir, "stream_progress"),
        read_table(spark, data_dir, "stream_runs"),
        read_table(spark, data_dir, "cluster_nodes"),
    )
