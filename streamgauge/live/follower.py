"""Run a stream over live tables and record its telemetry."""

from __future__ import annotations

import logging
import time
from collections.abc import Callable

from pyspark.sql.streaming.listener import StreamingQueryProgress

from streamgauge.jobs.streams.standard import StreamDefinition, Source
from streamgauge.jobs.telemetry.recorder import ProgressFeed, recorded_run
from streamgauge.sources.files import Location
from streamgauge.sources.tables import table_location
from streamgauge.streaming.listener import recording
from streamgauge.streaming.settings import DEFAULT_SETTINGS, StreamSettings
from streamgauge.streaming.sinks import NOOP_SINK

POLL_SECONDS = 0.5

# Reports arriving within this interval are published together to avoid one small file per report.
PUBLISH_SECONDS = 5.0

log = logging.getLogger(__name__)


def follow(
    definition: StreamDefinition,
    source: Source,
    folder: Location,
    settings: StreamSettings = DEFAULT_SETTINGS,
    *,
    until: Callable[[], bool] = lambda: False,
    discard: bool = False,
    cluster_id: int | None = None,
) -> None:
    """Run a stream until it is stopped or ``until`` returns true, logging one line per batch.

    The checkpoint and, unless discarded, the output are stored under the stream's name in
    ``folder``. The ``listener_log``, ``stream_progress`` and ``stream_runs`` tables are also written
    to ``folder``, so health reports can use it as their data folder while the stream runs.
    ``cluster_id`` links the run to its nodes in ``cluster_nodes``.
    """
    name = f"{definition.name}_discarded" if discard else definition.name
    stream = definition.over(source, folder / name, settings)
    sink = NOOP_SINK if discard else stream.result_table()[1]

    with (
        recording(table_location(folder.spark, folder.path, "listener_log")),
        recorded_run(definition, stream, sink, folder, cluster_id) as feed,
    ):
        _poll_progress(feed, until)


def describe_batch(report: StreamingQueryProgress) -> str:
    """Format a one-line summary of a batch's rates, duration, state size and watermark."""
    parts = [
        f"{report.name} batch {report.batchId}: {report.numInputRows} rows",
        f"{report.batchDuration} ms",
        f"{report.inputRowsPerSecond:.0f} rows/s in",
        f"{report.processedRowsPerSecond:.0f} rows/s processed",
    ]
    for state in report.stateOperators:
        parts.append(
            f"{state.numRowsTotal} keys held, {state.numRowsDroppedByWatermark} too late"
        )
    if "watermark" in report.eventTime:
        parts.append(f"watermark {report.eventTime['watermark']}")
    return ", ".join(parts)


def _poll_progress(feed: ProgressFeed, until: Callable[[], bool]) -> None:
    done, next_publish_at = False, time.monotonic()
    while not done:
        done = feed.query.awaitTermination(POLL_SECONDS) or until()
        for report in feed.collect():
            log.info(describe_batch(report))
        if time.monotonic() >= next_publish_at and feed.publish():
            next_publish_at = time.monotonic() + PUBLISH_SECONDS
