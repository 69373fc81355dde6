"""Output sinks for streaming queries."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame

from streamgauge.sources.files import Location
from streamgauge.sources.stored import AppendTable, SnapshotTable, StoredTable
from streamgauge.sources.workspace import reused

BatchSink = Callable[[DataFrame, int], None]


@dataclass(frozen=True)
class BuiltInSink:
    """A built-in Spark sink, which runs without a Python callback."""

    format: str
    path: str | None = None


Sink = BuiltInSink | BatchSink

NOOP_SINK = BuiltInSink("noop")


def parquet_sink(location: Location) -> BuiltInSink:
    """Return a Parquet sink that uses Spark's metadata log for exactly-once appends."""
    return BuiltInSink("parquet", location.path)


def discarding(batch: DataFrame, batch_id: int) -> None:
    """Fully evaluate a batch and discard the output."""
    batch.write.format("noop").mode("append").save()


@dataclass
class RowCounter:
    """A sink that discards its batches but counts their rows."""

    rows: int = 0

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        self.rows += batch.count()


def append_sink(table: AppendTable) -> BatchSink:
    """Return an append-mode sink that appends each batch to a table."""
    return _idempotent_sink(table, table.append)


def routing_sink(routes: Mapping[AppendTable, Column]) -> BatchSink:
    """Return a sink that appends rows matching each table's condition, projected to its schema."""

    def sink(batch: DataFrame, batch_id: int) -> None:
        with reused(batch):
            for table, condition in routes.items():
                append_sink(table)(
                    batch.filter(condition).select(*table.schema.names), batch_id
                )

    return sink


def overwrite_sink(table: SnapshotTable) -> BatchSink:
    """Return a complete-mode sink that overwrites a table with each batch."""
    return _idempotent_sink(table, table.replace)


def merge_sink(
    table: SnapshotTable, merge_fn: Callable[[DataFrame, DataFrame], DataFrame]
) -> BatchSink:
    """Return an update-mode sink that merges each batch using ``merge_fn(existing, batch)``."""
    return _idempotent_sink(
        table, lambda batch, batch_id: table.merge(batch, merge_fn, batch_id)
    )


def _idempotent_sink(table: StoredTable, write_batch: BatchSink) -> BatchSink:
    """Wrap a sink to skip the write when a committed batch is redelivered after a restart.

    The batch is still evaluated, because that is what updates the query's state.
    """

    def sink(batch: DataFrame, batch_id: int) -> None:
        process_batch = discarding if table.has(batch_id) else write_batch
        process_batch(batch, batch_id)

    return sink
