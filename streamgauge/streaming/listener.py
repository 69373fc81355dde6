"""A listener that logs streaming query events to a table."""

from __future__ import annotations

import json
import threading
import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime, timezone
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.streaming import listener as events

from streamgauge.sources.files import Location
from streamgauge.sources.schemas import SCHEMAS
from streamgauge.sources.tables import to_parquet_bytes

FLUSH_SECONDS = 30.0
DELIVERY_TIMEOUT_SECONDS = 300.0

_LOG_SCHEMA = SCHEMAS["listener_log"]


class ListenerLog(events.StreamingQueryListener):
    """Logs every started, progress, idle and terminated event of the session's queries.

    ``folder`` holds a ``listener_log`` table, which telemetry jobs can read while it is written.
    Events are buffered to avoid one file per report, and always flushed when a query terminates.
    """

    def __init__(self, folder: Location) -> None:
        self.folder = folder
        self._changed = threading.Condition()
        self._open_runs: set[str] = set()
        self._pending: list[dict[str, Any]] = []
        self._line_id = 0
        self._flushed_at = time.monotonic()

    def onQueryStarted(self, event: events.QueryStartedEvent) -> None:
        with self._changed:
            self._open_runs.add(str(event.runId))
            self._log(
                "started",
                _event_payload(event, timestamp=event.timestamp, name=event.name),
            )

    def onQueryProgress(self, event: events.QueryProgressEvent) -> None:
        self._log("progress", json.loads(event.progress.json))

    def onQueryIdle(self, event: events.QueryIdleEvent) -> None:
        self._log("idle", _event_payload(event, timestamp=event.timestamp))

    def onQueryTerminated(self, event: events.QueryTerminatedEvent) -> None:
        with self._changed:
            self._open_runs.discard(str(event.runId))
            self._changed.notify_all()
            ended_at = _now().isoformat(timespec="milliseconds").replace("+00:00", "Z")
            self._log(
                "terminated",
                _event_payload(event, timestamp=ended_at, exception=event.exception),
            )
            self._flush()

    def settle(self) -> None:
        """Wait for the termination event of every stopped query, then flush the buffer.

        Events are delivered asynchronously but in order, so no report follows a termination event.
        """
        with self._changed:
            started_runs = set(self._open_runs)
        stopped_runs = started_runs - {
            str(query.runId) for query in self.folder.spark.streams.active
        }
        with self._changed:
            all_terminated = self._changed.wait_for(
                lambda: stopped_runs.isdisjoint(self._open_runs),
                DELIVERY_TIMEOUT_SECONDS,
            )
            self._flush()
        if not all_terminated:
            raise TimeoutError("Spark did not report the end of every stopped stream")

    def lines(self) -> DataFrame:
        """Return the log records flushed so far."""
        self.folder.make_folder()
        return self.folder.spark.read.schema(_LOG_SCHEMA).parquet(self.folder.pattern)

    def _log(self, event_type: str, fields: dict[str, Any]) -> None:
        payload = json.dumps({"event": event_type, **fields})
        with self._changed:
            self._line_id = max(self._line_id + 1, time.time_ns())
            self._pending.append(
                {"line_id": self._line_id, "received_at": _now(), "payload": payload}
            )
            if time.monotonic() - self._flushed_at >= FLUSH_SECONDS:
                self._flush()

    def _flush(self) -> None:
        if self._pending:
            # Write directly: a Spark job could block all listeners while waiting for a free core.
            temp_file = self.folder.draft()
            temp_file.write_bytes(to_parquet_bytes(self._pending, _LOG_SCHEMA))
            temp_file.rename(self.folder / f"lines-{uuid.uuid4().hex}.parquet")
            self._pending.clear()
        self._flushed_at = time.monotonic()


@contextmanager
def recording(folder: Location) -> Iterator[ListenerLog]:
    """Log the session's query events within the context, waiting for final reports on exit."""
    listener = ListenerLog(folder)
    query_manager = folder.spark.streams
    query_manager.addListener(listener)
    try:
        yield listener
    finally:
        try:
            listener.settle()
        finally:
            query_manager.removeListener(listener)


def _event_payload(event: Any, **fields: Any) -> dict[str, Any]:
    return {"id": str(event.id), "runId": str(event.runId), **fields}


def _now() -> datetime:
    return datetime.now(timezone.utc)
