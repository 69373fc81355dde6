"""Health checks for a running stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    max_by,
    timestamp_micros,
    when,
)
from pyspark.sql.types import StructType

from streamgauge.functions.clock import hours_between
from streamgauge.functions.numbers import finite_or_null, regression_slope
from streamgauge.functions.progress import state_rows, sum_state_metric
from streamgauge.jobs.health.state import MIN_FORECAST_POINTS, hours_until_full
from streamgauge.jobs.streams.standard import STANDARD_STREAMS
from streamgauge.jobs.streams.watermarked import replay_events
from streamgauge.jobs.telemetry.recorder import recorded_run
from streamgauge.sources.stored import AppendTable
from streamgauge.sources.tables import read_table
from streamgauge.sources.telemetry import (
    deduplicate_reports,
    with_cluster_size,
    with_run_columns,
)
from streamgauge.sources.workspace import new_unique_folder
from streamgauge.streaming.settings import (
    DEFAULT_SETTINGS,
    PARTITIONS_PER_NODE,
    StreamSettings,
)
from streamgauge.streaming.sinks import NOOP_SINK
from streamgauge.streaming.totals import full_progress_metrics

_TELEMETRY_TABLES = ("stream_progress", "stream_runs")
_HEALTH_CHECK_SCHEMA = (
    "arrival_hour timestamp_ltz, input_rows bigint, state_keys bigint, cluster_id bigint, "
    "advised_partitions bigint, capacity_bytes bigint, ts timestamp_ltz, state_bytes bigint, "
    "processing_rate double, hours_left double"
)


def check_health(progress: DataFrame, runs: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return each run's total input, latest rate and state size, and cluster memory headroom."""
    reports = deduplicate_reports(
        progress,
        "ts",
        "num_input_rows",
        state_keys=state_rows(),
        state_bytes=sum_state_metric("memory_used_bytes"),
        processing_rate=coalesce(
            finite_or_null(col("processed_rows_per_second")), lit(0.0)
        ),
    )
    latest_columns = ("ts", "state_keys", "state_bytes", "processing_rate")
    growth_rate = regression_slope(
        col("state_bytes"), hours_between("started_at", "ts"), negligible=1.0
    )
    run_metrics = (
        with_run_columns(
            reports,
            runs.select("run_id", "cluster_id", "started_at"),
            progress,
            "inner",
        )
        .groupBy("run_id", "cluster_id")
        .agg(
            F.sum("num_input_rows").alias("input_rows"),
            *(max_by(name, "batch_id").alias(name) for name in latest_columns),
            when(count("*") >= MIN_FORECAST_POINTS, growth_rate).alias("growth"),
        )
    )
    return with_cluster_size(run_metrics, nodes, runs).select(
        *run_metrics.drop("growth").columns,
        (col("nodes") * PARTITIONS_PER_NODE).alias("advised_partitions"),
        col("memory_bytes").alias("capacity_bytes"),
        hours_until_full(col("state_bytes"), col("growth")).alias("hours_left"),
    )


def monitor_live_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: StreamSettings = DEFAULT_SETTINGS,
    cluster_id: int | None = None,
) -> DataFrame:
    """Check a streaming count's rate, state size and memory headroom after each hour of input.

    A single complete-mode stream runs throughout and publishes its telemetry incrementally. Each
    check reads only the persisted tables, as a remote monitor would. ``cluster_id`` defaults to
    the lowest ID in ``cluster_nodes``.
    """
    folder = new_unique_folder(spark, "monitor_live_stream", output_dir)
    nodes = read_table(spark, data_dir, "cluster_nodes")
    if cluster_id is None:
        (cluster_id,) = nodes.agg(F.min("cluster_id")).first()
    definition = STANDARD_STREAMS["complete"].named("monitor_live_stream")
    replay = replay_events(folder, data_dir, definition.tables)
    stream = definition.over(replay.stream, folder, settings)
    checks = AppendTable(folder / "checks", StructType.fromDDL(_HEALTH_CHECK_SCHEMA))

    with full_progress_metrics(spark), recorded_run(
        definition, stream, NOOP_SINK, folder, cluster_id
    ) as feed:
        for batch_id, hour_us in enumerate(replay.waiting_starts()):
            replay.release(batch_id)
            feed.query.processAllAvailable()
            feed.collect()
            feed.publish()
            telemetry = (
                read_table(spark, folder.path, name) for name in _TELEMETRY_TABLES
            )
            arrival_hour = timestamp_micros(lit(hour_us))
            check = check_health(*telemetry, nodes).withColumn(
                "arrival_hour", arrival_hour
            )
            checks.append(check.drop("run_id"))
    return checks.read()
