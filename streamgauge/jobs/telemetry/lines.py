"""Parse raw listener log lines into typed progress reports and run histories."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    col,
    count_distinct,
    isnotnull,
    isnull,
    least,
    lit,
    max_by,
    struct,
    substring_index,
    when,
)
from pyspark.sql.types import StringType

from streamgauge.functions.progress import state_rows
from streamgauge.functions.strict_json import camel_case, cast_variant, with_json_object
from streamgauge.operators.merge import get_latest_per_key
from streamgauge.sources.schemas import PROGRESS_SCHEMA
from streamgauge.sources.stored import AppendTable, SnapshotTable
from streamgauge.sources.tables import read_table, stream_table, union_all
from streamgauge.sources.workspace import get_job_folder
from streamgauge.streaming.runner import Stream
from streamgauge.streaming.settings import DEFAULT_SETTINGS, StreamSettings
from streamgauge.streaming.sinks import routing_sink

# Maps each progress table column to its source JSON field.
JSON_NAMES = {name: camel_case(name) for name in PROGRESS_SCHEMA.names} | {
    "query_name": "name",
    "query_id": "id",
    "ts": "timestamp",
    "batch_duration_ms": "batchDuration",
}

REQUIRED_COLUMNS = (
    "query_id",
    "run_id",
    "batch_id",
    "ts",
    "batch_duration_ms",
    "num_input_rows",
)

ACCEPTED = "accepted"
OTHER_EVENT = "other_event"
UNREADABLE = "unreadable"
INVALID = "invalid"


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse log lines into the progress table's columns where possible and add a ``verdict``.

    A line is unreadable unless it is a single complete JSON object. A progress event is invalid if
    a required field is missing or has the wrong JSON type; optional fields just become null.
    """
    json_types = {JSON_NAMES[field.name]: field.dataType for field in PROGRESS_SCHEMA}
    parsed = with_json_object(
        lines, "payload", {"event": StringType(), **json_types}, "json"
    )
    typed_lines = parsed.withColumns(
        {name: _field(name) for name in PROGRESS_SCHEMA.names}
    )
    has_required_fields = least(*(isnotnull(name) for name in REQUIRED_COLUMNS))
    verdict = (
        when(isnull("json"), UNREADABLE)
        .when(~_text("event").eqNullSafe("progress"), OTHER_EVENT)
        .when(has_required_fields, ACCEPTED)
        .otherwise(INVALID)
    )
    return typed_lines.withColumn("verdict", verdict).drop("json")


def extract_progress_reports(lines: DataFrame) -> DataFrame:
    """Return the valid progress reports in the log lines, with ``line_id`` and ``received_at``."""
    accepted = parse_lines(lines).filter(col("verdict") == ACCEPTED)
    return accepted.select(*PROGRESS_SCHEMA.names, "line_id", "received_at")


def ingest_progress_lines(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: StreamSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Route incoming listener log lines to the progress, quarantine and other-events tables.

    Quarantined lines are stored unchanged so they can be fixed and replayed. Returns each stored
    line's verdict, plus the report's key metrics for accepted lines.
    """
    name = "ingest_progress_lines"
    folder = get_job_folder(spark, name, output_dir)
    lines = stream_table(spark, data_dir, "listener_log")
    parsed = parse_lines(lines)
    raw_schema = parsed.select(*lines.columns, "verdict").schema
    progress = AppendTable(
        folder / "progress", parsed.select(*PROGRESS_SCHEMA.names, "line_id").schema
    )
    quarantine = AppendTable(folder / "quarantine", raw_schema)
    other_events = AppendTable(folder / "other_events", raw_schema)

    verdict = col("verdict")
    routes = {
        progress: verdict == ACCEPTED,
        quarantine: verdict.isin(UNREADABLE, INVALID),
        other_events: verdict == OTHER_EVENT,
    }
    Stream(name, parsed, folder, settings=settings).drain(routing_sink(routes))

    accepted = progress.read().select(
        "line_id",
        lit(ACCEPTED).alias("verdict"),
        *REQUIRED_COLUMNS,
        state_rows().alias("state_rows"),
    )
    other_verdicts = (
        table.read().select("line_id", "verdict")
        for table in (quarantine, other_events)
    )
    return union_all([accepted, *other_verdicts])


def upsert_reports(progress: DataFrame, lines: DataFrame) -> DataFrame:
    """Return the latest logged report for each run and batch, falling back to the stored one.

    ``action`` indicates whether the report was ``kept``, ``inserted`` or ``replaced``.
    """
    # Stored reports have a null received_at, which sorts first, so logged reports take precedence.
    versions = union_all(
        [progress.select(*PROGRESS_SCHEMA.names), extract_progress_reports(lines)]
    )
    is_logged = isnotnull("line_id")
    action = (
        when(bool_and(is_logged), "inserted")
        .when(bool_or(is_logged), "replaced")
        .otherwise("kept")
    )
    return get_latest_per_key(
        versions,
        ["run_id", "batch_id"],
        ["received_at", "line_id"],
        action.alias("action"),
    ).select(*PROGRESS_SCHEMA.names, "action")


def merge_progress_reports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert newly logged reports into the stored ones and write the result as a progress table."""
    merged = upsert_reports(
        read_table(spark, data_dir, "stream_progress"),
        read_table(spark, data_dir, "listener_log"),
    )
    table = SnapshotTable(
        get_job_folder(spark, "merge_progress_reports", output_dir), merged.schema
    )
    table.replace(merged)
    return table.read().select(
        "run_id",
        "batch_id",
        "query_id",
        "ts",
        "batch_duration_ms",
        "num_input_rows",
        "action",
    )


def trace_lifecycles(lines: DataFrame) -> DataFrame:
    """Return each run's start and end time, idle event count, status and error class."""
    json_types = dict.fromkeys(
        ["event", "runId", "timestamp", "exception"], StringType()
    )
    exception = _text("exception")
    error_class = substring_index(substring_index(exception, "\n", 1), ":", 1)
    lifecycle_events = (
        with_json_object(lines, "payload", json_types, "json")
        .select(
            "line_id",
            _text("event").alias("event"),
            _field("run_id").alias("run_id"),
            _field("ts").alias("ts"),
            error_class.alias("error_class"),
        )
        .filter(col("event").isin("started", "idle", "terminated"))
        .dropna(subset=["run_id", "ts"])
    )

    def when_event(event: str, value: Column) -> Column:
        return when(col("event") == event, value)

    ts = col("ts")
    runs = lifecycle_events.groupBy("run_id").agg(
        F.min(when_event("started", ts)).alias("started_at"),
        F.max(when_event("terminated", ts)).alias("ended_at"),
        count_distinct(when_event("idle", ts)).alias("idle_notices"),
        max_by("error_class", when_event("terminated", struct(ts, "line_id"))).alias(
            "error_class"
        ),
    )
    status = (
        when(isnull("ended_at"), "open")
        .when(isnull("error_class"), "stopped")
        .otherwise("failed")
    )
    return runs.select(
        "run_id",
        "started_at",
        "ended_at",
        "idle_notices",
        status.alias("status"),
        "error_class",
    )


def run_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct each run's start time, end time and failure cause from the raw listener log."""
    return trace_lifecycles(read_table(spark, data_dir, "listener_log"))


def _field(column: str) -> Column:
    return cast_variant(
        col("json")[JSON_NAMES[column]], PROGRESS_SCHEMA[column].dataType
    )


def _text(json_name: str) -> Column:
    return cast_variant(col("json")[json_name], StringType())
