"""Deterministic replay of stored tables as streams, in arrival order.

Which rows a watermark drops depends on micro-batch boundaries. To make those deterministic, the
tables are partitioned into time slices, and each slice is moved into the stream's input directory
while the previous batch is still committing. A slice may contain any number of files, all tables
advance together, and no empty batch runs between slices.
"""

from __future__ import annotations

import math
from collections import deque
from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, shiftright, unix_micros, xxhash64

from streamgauge.functions.clock import HOUR, to_micros
from streamgauge.sources.files import Location
from streamgauge.sources.ledger import Backlog, claim_new_rows, with_source_file
from streamgauge.sources.tables import target_batch_bytes, file_stream_reader, union_all

_SLICE = "slice"
_SOURCE = "source"
_LANE = "lane"
_LANE_BYTES = 1 << 20

SliceStrategy = Callable[[Backlog], range]


def slice_by_hour(backlog: Backlog) -> range:
    """Return the start times of hourly slices aligned to UTC hours."""
    hour_us = to_micros(HOUR)
    return range(backlog.first_us // hour_us * hour_us, backlog.last_us + 1, hour_us)


def slice_in_half(backlog: Backlog) -> range:
    """Return start times for two equal-duration slices, the minimum to exercise streaming state."""
    return _slice_evenly(backlog, 2)


def cluster_sized(backlog: Backlog) -> range:
    """Return start times for two or more equal-duration slices, each sized to use every core."""
    num_batches = math.ceil(
        backlog.file_bytes / target_batch_bytes(backlog.rows.sparkSession)
    )
    return _slice_evenly(backlog, max(2, num_batches))


class Replay:
    """Stage ``columns`` from file-based tables in ``location`` and release them slice by slice.

    Reopening a location resumes its replay and stages any rows appended to the tables since the
    last load, regardless of their ``arrived_at``. ``columns`` must include ``id``.
    """

    def __init__(
        self,
        location: Location,
        tables: Mapping[str, DataFrame],
        columns: Sequence[str],
        strategy: SliceStrategy,
    ) -> None:
        self._staged = location / "staged"
        self._released = location / "released"
        self._names = list(tables)
        self._schema = tables[self._names[0]].select(*columns).schema
        self._stage(tables, strategy)
        self._waiting = deque(
            slice_dir
            for load in _list_sorted_partitions(self._staged)
            for slice_dir in _list_sorted_partitions(load)
        )
        self._moves: list[tuple[Location, Location]] = []
        self._released.make_folder()

    @property
    def waiting(self) -> int:
        """The number of slices that have not been released."""
        return len(self._waiting)

    def waiting_starts(self) -> list[int]:
        """Return the start time of each pending slice in epoch microseconds, in release order."""
        return [int(slice_dir.path.rpartition("=")[2]) for slice_dir in self._waiting]

    def stream(self, name: str) -> DataFrame:
        """Return a stream of the released rows for one table."""
        reader = file_stream_reader(self._released.spark).schema(self._schema)
        return reader.parquet(f"{self._released.pattern}/*/{_SOURCE}={name}")

    def streams(self) -> list[DataFrame]:
        """Return one stream per table, in input order."""
        return [self.stream(name) for name in self._names]

    def release(self, batch_id: int) -> None:
        """Move the next slice into the input directory, unless ``batch_id`` already has one."""
        target = self._released / str(batch_id)
        if self._waiting and not target.exists():
            self._waiting[0].rename(target)
            self._moves.append((self._waiting.popleft(), target))

    def rewind(self) -> None:
        """Restage the slices this instance released, for replay with a new checkpoint."""
        while self._moves:
            staged, released = self._moves.pop()
            released.rename(staged)
            self._waiting.appendleft(staged)

    def _stage(self, tables: Mapping[str, DataFrame], strategy: SliceStrategy) -> None:
        source_df = union_all(
            with_source_file(df).withColumn(_SOURCE, lit(name))
            for name, df in tables.items()
        )
        previous_loads = _list_sorted_partitions(self._staged)
        staging_dir = self._staged.draft()
        backlog = claim_new_rows(source_df, previous_loads, staging_dir)
        if backlog is None:
            staging_dir.remove()
            return

        slice_starts = strategy(backlog)
        arrival_us = unix_micros("arrived_at")
        slice_start = arrival_us - pmod(
            arrival_us - slice_starts.start, lit(slice_starts.step)
        )
        sliced_df = backlog.rows.select(
            *self._schema.names, slice_start.alias(_SLICE), _SOURCE
        )
        writer = _repartition_slices(
            sliced_df, backlog.file_bytes / len(slice_starts)
        ).write
        writer.parquet(staging_dir.path, mode="append", partitionBy=[_SLICE, _SOURCE])
        staging_dir.rename(self._staged / f"load={len(previous_loads)}")


def _repartition_slices(sliced_df: DataFrame, slice_bytes: float) -> DataFrame:
    """Repartition and sort slices of roughly ``slice_bytes`` for fast micro-batch processing.

    Large slices are hash-partitioned by ID so that every core has a file to read. Rows are sorted
    to approximate state store key order, which compares an ID's least significant byte first. This
    gives consecutive lookups better locality in a store much larger than the CPU caches.
    """
    num_cores = sliced_df.sparkSession.sparkContext.defaultParallelism
    num_buckets = min(num_cores, math.ceil(slice_bytes / _LANE_BYTES))
    low_bytes = (
        shiftright("id", 8 * byte_index).bitwiseAND(0xFF) for byte_index in range(7)
    )
    sort_key = reduce(lambda acc, byte: acc * 256 + byte, low_bytes)
    # Sorting by the partition columns lets the writer skip its own sort and open each file once.
    return (
        sliced_df.withColumn(_LANE, pmod(xxhash64("id"), lit(num_buckets)))
        .hint("rebalance", _SLICE, _SOURCE, _LANE)
        .drop(_LANE)
        .sortWithinPartitions(_SLICE, _SOURCE, sort_key)
    )


def _slice_evenly(backlog: Backlog, num_slices: int) -> range:
    duration_us = (backlog.last_us - backlog.first_us) // num_slices + 1
    return range(backlog.first_us, backlog.last_us + 1, duration_us)


def _list_sorted_partitions(directory: Location) -> list[Location]:
    """List a directory's ``key=number`` partitions in numeric order."""
    names = sorted(directory.names(), key=lambda name: int(name.partition("=")[2]))
    return [directory / name for name in names]
