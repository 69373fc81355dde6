"""Streaming task metrics parsed from Spark event logs (``spark.eventLog.dir``).

The logs contain the per-task metrics shown in the Spark UI. The resulting ``task_metrics`` table
feeds the reports on skew, spill, garbage collection and small files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    from_json,
    regexp_replace,
    size,
    xxhash64,
)

from streamgauge.operators.lookup import lookup_join
from streamgauge.sources.files import Location

_STAGE_SUBMITTED_SCHEMA = """
    `Stage Info` struct<`Stage ID`: int, `Parent IDs`: array<int>>,
    Properties struct<`spark.jobGroup.id`: string, `streaming.sql.batchId`: string>
"""

_TASK_END_SCHEMA = """
    `Stage ID` int,
    `Task End Reason` struct<Reason: string>,
    `Task Info` struct<
        `Task ID`: bigint, `Partition ID`: int, Attempt: int, Host: string,
        `Launch Time`: bigint, `Finish Time`: bigint>,
    `Task Metrics` struct<
        `Executor Run Time`: bigint, `JVM GC Time`: bigint, `Disk Bytes Spilled`: bigint,
        `Input Metrics`: struct<`Records Read`: bigint>,
        `Shuffle Read Metrics`: struct<`Total Records Read`: bigint>,
        `Shuffle Write Metrics`: struct<`Shuffle Bytes Written`: bigint>,
        `Output Metrics`: struct<`Bytes Written`: bigint>>
"""


def read_task_metrics(log_dir: Location) -> DataFrame:
    """Return one row per micro-batch task attempt for all applications in the log directory.

    ``stage_no`` is 0 for source stages and 1 for all post-shuffle stages. Task and node IDs are
    hashes because Spark's own IDs are only unique within an application.
    """
    # A rolling log is a directory of events_N_... files; a non-rolling log is a single file.
    application = regexp_replace(
        "_metadata.file_path", r"(/events_\d+_[^/]*|\.inprogress)$", ""
    )
    lines_df = log_dir.spark.read.text(
        log_dir.pattern, recursiveFileLookup=True
    ).select("value", application.alias("application"))

    batch_id = col("Properties")["streaming.sql.batchId"].try_cast("bigint")
    stages_df = (
        _parse_events(lines_df, "SparkListenerStageSubmitted", _STAGE_SUBMITTED_SCHEMA)
        .filter(batch_id.isNotNull())
        .groupBy("application", col("Stage Info.Stage ID"))
        .agg(
            F.min(col("Properties")["spark.jobGroup.id"]).alias("run_id"),
            F.min(batch_id).alias("batch_id"),
            F.max(size("Stage Info.Parent IDs") > 0).cast("int").alias("stage_no"),
        )
    )
    tasks_df = _parse_events(
        lines_df, "SparkListenerTaskEnd", _TASK_END_SCHEMA
    ).withColumn("task_id", xxhash64("application", "Task Info.Task ID"))

    info = col("Task Info")
    metrics = col("Task Metrics")
    # A task whose executor was lost has no metrics, only launch and finish times.
    run_ms = coalesce(
        metrics["Executor Run Time"], info["Finish Time"] - info["Launch Time"]
    )
    input_records = metrics["Input Metrics"]["Records Read"]
    shuffle_records = metrics["Shuffle Read Metrics"]["Total Records Read"]
    return (
        lookup_join(
            tasks_df,
            stages_df,
            "application",
            "Stage ID",
            spread_by=["task_id"],
            how="inner",
        )
        .filter(run_ms.isNotNull())
        .select(
            "task_id",
            "run_id",
            "batch_id",
            "stage_no",
            info["Partition ID"].alias("partition_no"),
            info["Attempt"].alias("attempt"),
            (col("Task End Reason.Reason") == "Success").alias("succeeded"),
            xxhash64(info["Host"]).alias("node_id"),
            run_ms.alias("run_ms"),
            metrics["JVM GC Time"].alias("gc_ms"),
            (input_records + shuffle_records).alias("records_read"),
            metrics["Shuffle Write Metrics"]["Shuffle Bytes Written"].alias(
                "shuffle_bytes"
            ),
            metrics["Disk Bytes Spilled"].alias("spill_bytes"),
            metrics["Output Metrics"]["Bytes Written"].alias("output_bytes"),
        )
    )


def _parse_events(lines_df: DataFrame, event_type: str, schema: str) -> DataFrame:
    """Parse events of one type, filtering on the line prefix to avoid parsing other events."""
    return (
        lines_df.filter(col("value").startswith(f'{{"Event":"{event_type}"'))
        .select("application", from_json("value", schema).alias("event"))
        .select("application", "event.*")
    )
