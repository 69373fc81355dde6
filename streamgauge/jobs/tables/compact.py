"""Compact the small files left by small inserts into a few larger files per event hour."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    lit,
    lpad,
    pmod,
    when,
)

from streamgauge.functions.clock import HOUR, time_bucket_index, utc_date
from streamgauge.operators.lookup import lookup_join
from streamgauge.sources.files import Location
from streamgauge.sources.schemas import ERROR_TABLES
from streamgauge.sources.stored import SnapshotTable
from streamgauge.sources.tables import read_table, row_origin_hash, union_all
from streamgauge.sources.workspace import get_job_folder, materialize

MAX_FILE_ROWS = 1_000_000

# Hash partitioning is slightly uneven, so leave headroom to avoid tiny overflow files.
FILL_TARGET = 0.98


class RowCountError(RuntimeError):
    """Raised when a rewrite's output row count differs from its input row count."""


def compact_by_hour(
    source_dfs: Sequence[DataFrame],
    target: Location,
    max_file_rows: int = MAX_FILE_ROWS,
) -> SnapshotTable:
    """Overwrite ``target`` with the rows of the given file scans, partitioned by event hour.

    Each hour is salted into one bucket per output file, so large hours are written in parallel.
    The new files are published only if their row count matches the input.
    """
    columns = [*source_dfs[0].columns, "event_hour"]
    events_df = union_all(
        df.withColumn("origin", row_origin_hash()) for df in source_dfs
    )
    events_df = events_df.withColumn("event_hour", _hour_label("event_time"))
    counts_df = materialize(
        events_df.groupBy("event_hour").agg(count("*").alias("hour_rows"))
    )

    hour_rows = col("hour_rows")
    num_files = when(
        hour_rows > max_file_rows, ceil(hour_rows / (max_file_rows * FILL_TARGET))
    )
    repartitioned_df = (
        lookup_join(events_df, counts_df, "event_hour", spread_by=["origin"])
        .repartition("event_hour", pmod("origin", num_files.otherwise(1)))
        .select(*columns)
    )

    def validate_row_count(written_df: DataFrame) -> None:
        expected = counts_df.agg(F.sum(hour_rows)).first()[0] or 0
        actual = written_df.count()
        if actual != expected:
            raise RowCountError(
                f"read {expected} rows but wrote {actual} for {target.path}"
            )

    options = {"maxRecordsPerFile": max_file_rows}
    table = SnapshotTable(
        target, repartitioned_df.schema, partition_by="event_hour", options=options
    )
    table.replace(repartitioned_df, audit=validate_row_count)
    return table


def describe_folders(table: SnapshotTable) -> DataFrame:
    """Return row, insert and file statistics for each hourly partition of a compacted table."""
    df = table.read().select("event_hour", "arrived_at", "_metadata.file_path")
    inserts_df = df.groupBy("event_hour").agg(
        count_distinct("arrived_at").alias("insert_count")
    )
    file_stats_df = (
        df.groupBy("event_hour", "file_path")
        .count()
        .groupBy("event_hour")
        .agg(
            F.sum("count").alias("row_count"),
            count("*").alias("file_count"),
            F.max("count").alias("largest_file_rows"),
        )
    )
    hour = concat("event_hour", lit(":00:00Z")).try_cast("timestamp_ltz")
    return file_stats_df.join(inserts_df, "event_hour").select(
        hour.alias("event_hour"),
        "row_count",
        "insert_count",
        "file_count",
        "largest_file_rows",
    )


def compact_event_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compact both error tables into event-hour partitions and return partition statistics."""
    source_dfs = [read_table(spark, data_dir, name) for name in ERROR_TABLES]
    target = get_job_folder(spark, "compact_event_files", output_dir)
    return describe_folders(compact_by_hour(source_dfs, target))


def _hour_label(ts_col: str) -> Column:
    """Format the UTC hour as a partition value like ``2025-03-14T21``, or ``unknown`` if null."""
    hour = lpad(pmod(time_bucket_index(ts_col, HOUR), lit(24)).cast("string"), 2, "0")
    return coalesce(
        concat(utc_date(ts_col).cast("string"), lit("T"), hour), lit("unknown")
    )
