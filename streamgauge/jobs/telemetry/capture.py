"""Capture a stream's progress reports while it runs."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, dense_rank, lit

from streamgauge.functions.progress import event_time_stat, state_rows, sum_state_metric
from streamgauge.jobs.streams.watermarked import closed_error_windows
from streamgauge.jobs.telemetry.lines import extract_progress_reports
from streamgauge.sources.schemas import PROGRESS_SCHEMA
from streamgauge.sources.stored import SnapshotTable
from streamgauge.sources.tables import union_all
from streamgauge.sources.workspace import new_unique_folder, get_job_folder
from streamgauge.streaming.listener import recording
from streamgauge.streaming.runner import Stream
from streamgauge.streaming.settings import DEFAULT_SETTINGS, StreamSettings
from streamgauge.streaming.sinks import discarding


def capture_progress(stream: Stream) -> DataFrame:
    """Drain a stream, discard its output, and save all its runs' reports to a progress table."""
    with recording(stream.folder / "listener_log") as log:
        query = stream.drain(discarding)

    reports = extract_progress_reports(log.lines()).filter(col("query_id") == query.id)
    progress = SnapshotTable(stream.folder / "progress", PROGRESS_SCHEMA)
    progress.replace(reports.select(*PROGRESS_SCHEMA.names))
    return progress.read()


def capture_stream_progress(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: StreamSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Run the watermarked error count and save all its progress reports to a progress table.

    The counts are discarded. Returns input rows, watermark, state size and dropped groups for each
    non-empty batch. Batch numbering skips the empty batches at the end of each run.
    """
    name = "capture_stream_progress"
    stream = closed_error_windows(
        name, get_job_folder(spark, name, output_dir), data_dir, settings
    )
    # There is only one row per arrival hour, so sorting in a single task is safe.
    batch_no = dense_rank().over(Window.partitionBy("query_id").orderBy("batch_id")) - 1
    return (
        capture_progress(stream)
        .filter(col("num_input_rows") > 0)
        .select(
            batch_no.alias("batch_no"),
            col("num_input_rows").alias("input_rows"),
            event_time_stat("watermark").alias("watermark"),
            state_rows().alias("state_keys"),
            sum_state_metric("num_rows_removed").alias("removed_keys"),
            sum_state_metric("num_rows_dropped_by_watermark").alias("dropped_groups"),
            "batch_duration_ms",
        )
    )


def output_mode_dashboard(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: StreamSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Compare the error count's rates, batch duration and state in complete and append mode.

    Both streams use the same watermark and input batches, and run sequentially to avoid resource
    contention. ``state_keys`` grows monotonically in complete mode and levels off in append mode.
    On RocksDB, ``state_bytes`` may not track the key count because it includes write buffers.
    """
    name = "output_mode_dashboard"
    folder = new_unique_folder(spark, name, output_dir)
    base_stream = closed_error_windows(name, folder, data_dir, settings)

    def capture_metrics(mode: str) -> DataFrame:
        base_stream.replay.rewind()
        stream = replace(
            base_stream, name=f"{name}_{mode}", folder=folder / mode, output_mode=mode
        )
        return capture_progress(stream).select(
            lit(mode).alias("output_mode"),
            col("batch_id").cast("int").alias("batch_no"),
            col("num_input_rows").alias("input_rows"),
            "input_rows_per_second",
            "processed_rows_per_second",
            "batch_duration_ms",
            state_rows().alias("state_keys"),
            sum_state_metric("memory_used_bytes").alias("state_bytes"),
        )

    return union_all(map(capture_metrics, ("complete", "append"))).filter(
        col("input_rows") > 0
    )
