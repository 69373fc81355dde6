"""Dashboard tables updated incrementally from the stream of progress reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, lit, try_divide

from streamgauge.functions.clock import HOUR, MINUTE, floor_timestamp, time_bucket_index
from streamgauge.functions.progress import state_rows
from streamgauge.operators.merge import get_latest_per_key
from streamgauge.sources.stored import SnapshotTable
from streamgauge.sources.tables import stream_table, union_all
from streamgauge.sources.workspace import get_job_folder
from streamgauge.streaming.runner import Stream
from streamgauge.streaming.settings import DEFAULT_SETTINGS, StreamSettings
from streamgauge.streaming.sinks import merge_sink


def keep_newest_status(stored: DataFrame, reports: DataFrame) -> DataFrame:
    """Return each query's latest report from either input, so late data never overwrites it."""
    return get_latest_per_key(
        stored.unionByName(reports), ["query_id"], ["ts", "batch_id", "run_id"]
    )


def latest_query_status(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: StreamSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Maintain a live table of each query's latest report across query restarts."""
    name = "latest_query_status"
    reports = stream_table(spark, data_dir, "stream_progress").select(
        "query_id",
        "query_name",
        "run_id",
        "batch_id",
        "ts",
        "num_input_rows",
        "batch_duration_ms",
        state_rows().alias("state_rows"),
    )
    stream = Stream(
        name, reports, get_job_folder(spark, name, output_dir), settings=settings
    )
    table = SnapshotTable(stream.result, reports.schema)
    stream.drain(merge_sink(table, keep_newest_status))
    return table.read()


def deduplicate_stream(df: DataFrame) -> DataFrame:
    """Deduplicate an update-mode stream, emitting each row only in the first batch containing it.

    ``dropDuplicates`` would shuffle all duplicates of a row to one task; an aggregation combines
    them map-side. It also re-emits rows repeated in later batches, which are filtered by batch time.
    """
    return (
        df.withColumn("batch_time", current_timestamp())
        .groupBy(*df.columns)
        .agg((F.min("batch_time") == F.max("batch_time")).alias("is_new"))
        .filter("is_new")
        .drop("is_new")
    )


def add_up_minutes(*parts: DataFrame) -> DataFrame:
    """Aggregate per-report or per-minute throughput metrics by minute and query name."""
    return (
        union_all(parts)
        .groupBy("hour", "start", "query_name")
        .agg(
            F.sum("batches").alias("batches"),
            F.sum("input_rows").alias("input_rows"),
            F.max("max_duration_ms").alias("max_duration_ms"),
            F.sum("busy_ms").alias("busy_ms"),
        )
    )


def roll_up_minutes(reports: DataFrame) -> DataFrame:
    """Aggregate batches, rows and durations by minute and query name from deduplicated reports."""
    return add_up_minutes(
        reports.select(
            time_bucket_index("ts", HOUR).alias("hour"),
            floor_timestamp("ts", MINUTE).alias("start"),
            "query_name",
            lit(1).alias("batches"),
            col("num_input_rows").alias("input_rows"),
            col("batch_duration_ms").alias("max_duration_ms"),
            col("batch_duration_ms").alias("busy_ms"),
        )
    )


def progress_minute_rollup(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: StreamSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Maintain a live table of throughput by minute and query name, ignoring duplicate reports.

    Reports may arrive arbitrarily late, so deduplication state is never evicted. The table is
    partitioned by hour, and each micro-batch merges its new reports into the affected partitions.
    """
    name = "progress_minute_rollup"
    reports = deduplicate_stream(
        stream_table(spark, data_dir, "stream_progress").select(
            "run_id",
            "batch_id",
            "ts",
            "query_name",
            "num_input_rows",
            "batch_duration_ms",
        )
    )
    stream = Stream(
        name, reports, get_job_folder(spark, name, output_dir), "update", settings
    )
    table = SnapshotTable(
        stream.result, roll_up_minutes(reports).schema, partition_by="hour"
    )
    sink = merge_sink(table, add_up_minutes)
    stream.drain(lambda batch, batch_id: sink(roll_up_minutes(batch), batch_id))

    rate = try_divide(col("input_rows") * 1000.0, "busy_ms")
    return table.read().withColumn("processing_rate", rate).drop("hour", "busy_ms")
