"""Inspect the query plans and state stores of streaming queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from streamgauge.jobs.streams.watermarked import closed_error_windows
from streamgauge.operators.windows import count_per_window, with_watermark
from streamgauge.plans.explain import get_plan_text, with_plan_features
from streamgauge.session import run_concurrently
from streamgauge.sources.schemas import BASE_TABLE, ERROR_TABLES
from streamgauge.sources.stored import SnapshotTable
from streamgauge.sources.tables import create_small_df, stream_table, stream_tables
from streamgauge.sources.workspace import new_unique_folder, get_job_folder
from streamgauge.streaming.runner import Stream
from streamgauge.streaming.settings import DEFAULT_SETTINGS, StreamSettings
from streamgauge.streaming.sinks import NOOP_SINK


def stream_plan_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: StreamSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Save the short and extended query plans of the passthrough and watermarked count streams.

    A streaming query has no plan until it has run a micro-batch, so both streams are run first.
    Each plan is reported with its shuffle count and whether it is stateful or has a watermark.
    """
    folder = get_job_folder(spark, "stream_plan_report", output_dir)
    streaming_dfs = {
        "passthrough": stream_table(spark, data_dir, BASE_TABLE),
        "watermarked_count": count_per_window(
            with_watermark(stream_tables(spark, data_dir, ERROR_TABLES))
        ),
    }

    def collect_plans(name: str) -> list[dict]:
        run_folder = new_unique_folder(spark, name, folder.path)
        # Spark reports the plan of the last micro-batch, so that batch should have input rows.
        stream = Stream(
            name, streaming_dfs[name], run_folder, "append", settings, flush=False
        )
        query = stream.drain(NOOP_SINK)
        return [
            {
                "stream_name": name,
                "plan_kind": kind,
                "plan": get_plan_text(query, extended=extended),
            }
            for kind, extended in (("short", False), ("extended", True))
        ]

    rows = [
        row
        for plans in run_concurrently(spark, collect_plans, streaming_dfs)
        for row in plans
    ]
    report_df = with_plan_features(
        create_small_df(
            spark, rows, "stream_name string, plan_kind string, plan string"
        )
    )
    table = SnapshotTable(folder / "plans", report_df.schema)
    table.replace(report_df)
    return table.read()


def read_state_counts(stream: Stream) -> DataFrame:
    """Read a windowed count's state store rows from its checkpoint."""
    spark = stream.rows.sparkSession
    if not (stream.checkpoint / "commits").names():
        empty_df = create_small_df(spark, [], stream.rows.schema)
        return empty_df.withColumn("state_partition", lit(None).cast("int"))
    return (
        spark.read.format("statestore")
        .load(stream.checkpoint.path)
        .select(
            col("key.window.start").alias("window_start"),
            col("key.window.end").alias("window_end"),
            "key.id",
            "value.count",
            col("partition_id").alias("state_partition"),
        )
    )


def open_window_state(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: StreamSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return the error counts that append mode has not yet emitted, with their state partitions.

    Append mode emits nothing for a window until the watermark has passed it, so the latest
    minutes are missing from its output. They are in the state store, which Spark can read as a
    table without affecting the stream.
    """
    name = "open_window_state"
    stream = closed_error_windows(
        name, get_job_folder(spark, name, output_dir), data_dir, settings
    )
    stream.drain_to_table()
    return read_state_counts(stream)
