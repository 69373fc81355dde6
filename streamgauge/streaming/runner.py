"""Streaming query lifecycle: start with the given settings, process available input, and stop."""

from __future__ import annotations

import threading
import time
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from streamgauge.functions.clock import MINUTE, to_interval_string
from streamgauge.session import conf_overrides, job_properties
from streamgauge.sources.files import Location
from streamgauge.sources.replay import Replay
from streamgauge.sources.stored import AppendTable, SnapshotTable
from streamgauge.streaming.settings import DEFAULT_SETTINGS, StreamSettings
from streamgauge.streaming.sinks import (
    BatchSink,
    BuiltInSink,
    Sink,
    append_sink,
    parquet_sink,
    overwrite_sink,
)

POLL_SECONDS = 0.05

# Without Hadoop's native library, the default manager forks processes for every local rename.
LOCAL_CHECKPOINTS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing."
        "FileSystemBasedCheckpointFileManager"
    )
}

# A stateful count chains three hash tables in one task. By default, each grows with the number of
# groups in its partition until the executor runs out of memory. This undocumented Spark setting
# forces a table to sort and spill after the given number of rows. Its first value is the default
# capacity of the first-level fast hash map.
ROWS_PER_HASH_TABLE = 500_000
_AGGREGATE_FALLBACK_KEY = "spark.sql.TungstenAggregate.testFallbackStartsAt"

# Spilling breaks the order in which a replay sends keys to the state store, so replays use a
# higher spill threshold: about 400 MB per hash table.
ROWS_PER_REPLAYED_HASH_TABLE = 3_000_000

# A query copies the shared session config on startup, so only one thread may start one at a time.
_start_lock = threading.Lock()


@dataclass(frozen=True)
class Stream:
    """A named streaming query that stores its checkpoint, and usually its output, in ``folder``.

    If ``rows`` is derived from a ``replay``, running the stream also advances that replay.
    ``flush`` enables no-data micro-batches, so a watermark advance takes effect immediately.
    Disabling ``count_keys`` saves a RocksDB lookup per write, but omits key counts from reports.
    With ``unload_state``, executors hold a partition's state only while its task runs. This suits
    single-batch streams, as every subsequent batch has to reload the state.
    """

    name: str
    rows: DataFrame
    folder: Location
    output_mode: str = "append"
    settings: StreamSettings = DEFAULT_SETTINGS
    replay: Replay | None = None
    flush: bool = True
    count_keys: bool = True
    unload_state: bool = False

    @property
    def checkpoint(self) -> Location:
        return self.folder / "checkpoint"

    @property
    def result(self) -> Location:
        return self.folder / "result"

    def next_batch_id(self) -> int:
        """Return the id of the first batch not yet recorded in the checkpoint's offset log."""
        return max(map(int, (self.checkpoint / "offsets").names()), default=-1) + 1

    def start(self, sink: Sink, *, available_now: bool = False) -> StreamingQuery:
        """Start or resume the query, restoring the session config once the query has copied it."""
        spark = self.rows.sparkSession
        writer = (
            self._writer(sink)
            .queryName(self.name)
            .outputMode(self.output_mode)
            .option("checkpointLocation", self.checkpoint.path)
        )
        if available_now:
            writer = writer.trigger(availableNow=True)
        elif self.settings.trigger_interval:
            writer = writer.trigger(
                processingTime=to_interval_string(self.settings.trigger_interval)
            )

        pool = self.settings.scheduler_pool
        properties = {"spark.scheduler.pool": pool} if pool else {}
        if self.replay is not None:
            self.replay.release(self.next_batch_id())
        with _start_lock, conf_overrides(spark, self._sql_conf()), job_properties(
            spark, properties
        ):
            return writer.start()

    @contextmanager
    def running(
        self, sink: Sink, *, available_now: bool = False
    ) -> Iterator[StreamingQuery]:
        """Run the query within the context and always stop it on exit."""
        query = self.start(sink, available_now=available_now)
        try:
            yield query
        finally:
            query.stop()

    def drain(self, sink: Sink) -> StreamingQuery:
        """Process all available input and stop. The returned query retains progress and plans."""
        available_now = self.replay is None and self.settings.trigger_interval is None
        with self.running(sink, available_now=available_now) as query:
            if available_now:
                query.awaitTermination()
            else:
                query.processAllAvailable()
        return query

    def result_table(self) -> tuple[AppendTable | SnapshotTable, BatchSink]:
        """Return the result table and its sink for the output mode (append or complete)."""
        if self.output_mode == "complete":
            snapshot_table = SnapshotTable(self.result, self.rows.schema)
            return snapshot_table, overwrite_sink(snapshot_table)
        append_table = AppendTable(self.result, self.rows.schema)
        return append_table, append_sink(append_table)

    def drain_to_table(self) -> DataFrame:
        """Drain the stream into its :meth:`result_table` and return the table's contents."""
        table, sink = self.result_table()
        self.drain(sink)
        return table.read()

    def drain_to_files(self) -> DataFrame:
        """Drain an append-mode stream into Spark's built-in file sink and read the output back."""
        self.drain(parquet_sink(self.result))
        return self.rows.sparkSession.read.schema(self.rows.schema).parquet(
            self.result.path
        )

    def _sql_conf(self) -> dict[str, str]:
        conf = self.settings.sql_conf(self.rows.sparkSession)
        conf["spark.sql.streaming.noDataMicroBatches.enabled"] = str(self.flush).lower()
        spill_threshold = (
            ROWS_PER_HASH_TABLE if self.replay is None else ROWS_PER_REPLAYED_HASH_TABLE
        )
        conf[_AGGREGATE_FALLBACK_KEY] = f"{1 << 16},{spill_threshold}"
        if not self.count_keys:
            conf["spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows"] = (
                "false"
            )
        if self.unload_state:
            conf["spark.sql.streaming.stateStore.unloadOnCommit"] = "true"
        return conf | LOCAL_CHECKPOINTS if self.checkpoint.is_local else conf

    def _writer(self, sink: Sink) -> DataStreamWriter:
        writer = self.rows.writeStream
        replay = self.replay
        if isinstance(sink, BuiltInSink):
            if replay is not None:
                raise TypeError(
                    "a replay advances from within a batch sink, not a built-in one"
                )
            writer = writer.format(sink.format)
            return writer.option("path", sink.path) if sink.path else writer
        if replay is None:
            return writer.foreachBatch(sink)

        def write_and_advance_replay(batch: DataFrame, batch_id: int) -> None:
            sink(batch, batch_id)
            replay.release(batch_id + 1)

        return writer.foreachBatch(write_and_advance_replay)


def wait_until(query: StreamingQuery, condition: Callable[[], bool]) -> None:
    """Block until the condition is true. Raise if the query fails or terminates first."""
    while not condition():
        if query.awaitTermination(POLL_SECONDS):
            raise RuntimeError(
                f"stream {query.name} was stopped before it had finished"
            )


def await_first_trigger(query: StreamingQuery) -> None:
    """Block until the query's first trigger has run, whether or not it found data."""
    wait_until(
        query,
        lambda: query.lastProgress is not None
        or query.status["message"].startswith("Waiting"),
    )


def await_rows(
    query: StreamingQuery, expected_rows: int, patience: timedelta = MINUTE
) -> None:
    """Block until this run has committed at least ``expected_rows`` input rows.

    This avoids the extra trigger interval that ``processAllAvailable`` waits to confirm there is
    no new data. Raise ``TimeoutError`` if rows are still missing after the query has been idle for
    longer than ``patience``.
    """
    rows_by_batch: dict[int, int] = {}
    last_active_at = time.monotonic()

    def has_expected_rows() -> bool:
        nonlocal last_active_at
        progress = query.lastProgress
        if (
            progress is not None
            and rows_by_batch.get(progress.batchId) != progress.numInputRows
        ):
            rows_by_batch.update(
                {p.batchId: p.numInputRows for p in query.recentProgress}
            )
        missing_rows = expected_rows - sum(rows_by_batch.values())
        if query.status["isDataAvailable"]:
            last_active_at = time.monotonic()
        elif (
            missing_rows > 0
            and time.monotonic() - last_active_at > patience.total_seconds()
        ):
            raise TimeoutError(
                f"stream {query.name} ran out of input {missing_rows} rows short"
            )
        return missing_rows <= 0

    wait_until(query, has_expected_rows)
