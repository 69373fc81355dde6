"""Record a running stream's telemetry in ``stream_runs`` and ``stream_progress``."""

from __future__ import annotations

import json
import time
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime, timezone
from typing import Any

from pyspark.sql.types import ArrayType, DataType, StructType, TimestampType
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.listener import StreamingQueryProgress

from streamgauge.functions.clock import to_interval_string
from streamgauge.functions.strict_json import camel_case
from streamgauge.jobs.streams.standard import StreamDefinition
from streamgauge.jobs.telemetry.lines import JSON_NAMES
from streamgauge.sources.files import Location
from streamgauge.sources.schemas import PROGRESS_SCHEMA
from streamgauge.sources.stored import AppendTable, SnapshotTable, open_data_table
from streamgauge.sources.tables import create_small_df
from streamgauge.streaming.runner import Stream
from streamgauge.streaming.sinks import NOOP_SINK, Sink


class ProgressFeed:
    """Publishes a query's progress reports to a progress table, once per batch."""

    def __init__(self, query: StreamingQuery, table: AppendTable) -> None:
        self.query, self._table = query, table
        self._collected_to = -1
        self._unpublished: list[dict[str, Any]] = []

    def collect(self) -> list[StreamingQueryProgress]:
        """Buffer and return reports since the last call. Poll often: Spark retains only recent ones."""
        latest = self.query.lastProgress
        # An idle trigger's report carries the ID of the next batch, which has not run yet.
        if (
            latest is None
            or latest.batchId - (not _has_executed_batch(latest)) <= self._collected_to
        ):
            return []
        recent = filter(_has_executed_batch, self.query.recentProgress)
        reports = [report for report in recent if report.batchId > self._collected_to]
        for report in reports:
            self._unpublished.append(
                _as_record(json.loads(report.json), PROGRESS_SCHEMA)
            )
            self._collected_to = report.batchId
        return reports

    def publish(self) -> bool:
        """Append any buffered reports. Commit IDs are timestamps because runs may share a table."""
        if not self._unpublished:
            return False
        self._table.append_records(self._unpublished, commit=time.time_ns())
        self._unpublished.clear()
        return True


@contextmanager
def recorded_run(
    definition: StreamDefinition,
    stream: Stream,
    sink: Sink,
    data: Location,
    cluster_id: int | None,
) -> Iterator[ProgressFeed]:
    """Run a stream within the ``with`` block, writing its telemetry to the ``data`` folder.

    The run's row is written at startup and overwritten with the outcome when the stream stops or
    fails. If the process is killed, the outcome stays null.
    """
    spark = data.spark
    delay = definition.watermark_delay
    runs = open_data_table(data, "stream_runs")
    progress = open_data_table(data, "stream_progress")
    run_snapshot = SnapshotTable(runs.folder(time.time_ns()), runs.schema)
    progress.location.make_folder()
    run = {
        "query_name": stream.name,
        "cluster_id": cluster_id,
        "started_at": datetime.now(timezone.utc),
        "output_mode": stream.output_mode,
        "trigger_ms": stream.settings.trigger_ms,
        "watermark_delay": to_interval_string(delay) if delay else None,
        "state_store": stream.settings.state_store,
        "shuffle_partitions": stream.settings.partitions(spark),
        "source_tables": list(definition.tables),
        "sink_table": None if sink == NOOP_SINK else stream.result.path,
    }
    with stream.running(sink) as query:
        feed = ProgressFeed(query, progress)
        run |= {"run_id": query.runId, "query_id": query.id}
        run_snapshot.replace(create_small_df(spark, [run], runs.schema))
        try:
            yield feed
        finally:
            query.stop()
            feed.collect()
            feed.publish()
            run_snapshot.replace(
                create_small_df(
                    spark, [run | {"outcome": _outcome(query)}], runs.schema
                )
            )


def _has_executed_batch(report: StreamingQueryProgress) -> bool:
    return "addBatch" in report.durationMs


def _as_record(value: Any, data_type: DataType) -> Any:
    """Map a report's JSON to the progress schema. It comes from Spark, so it needs no validation."""
    match data_type:
        case StructType():
            json_names = (
                JSON_NAMES.get(field.name, camel_case(field.name))
                for field in data_type
            )
            fields = zip(data_type, map(value.get, json_names))
            return {
                field.name: _as_record(field_value, field.dataType)
                for field, field_value in fields
            }
        case ArrayType():
            return [_as_record(element, data_type.elementType) for element in value]
        case TimestampType():
            return datetime.fromisoformat(value.replace("Z", "+00:00"))
    return value


def _outcome(query: StreamingQuery) -> str:
    error = query.exception()
    if error is None:
        return "stopped"
    return "out_of_memory" if "OutOfMemoryError" in str(error) else "failed"
