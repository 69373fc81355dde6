"""Incremental load tracking for append-only tables.

Arrival time alone cannot identify new rows. A file can appear after a load yet contain rows as old
as those already loaded, for example with two writers or a multi-file insert. Each load therefore
keeps a ledger of its source files, with an arrival-time high-water mark per file. The ledger is a
hidden Parquet table inside the load's directory, so a single rename commits both.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    greatest,
    isnull,
    lit,
    timestamp_micros,
    unix_micros,
)

from streamgauge.operators.lookup import lookup_join
from streamgauge.sources.files import Location

_LEDGER_PATH = "_ledger/files"
_LEDGER_SCHEMA = "file string, after_us long, through_us long"


@dataclass(frozen=True)
class Backlog:
    """Unprocessed rows, their arrival-time bounds and the total size of their source files."""

    rows: DataFrame
    first_us: int
    last_us: int
    file_bytes: int


def with_source_file(df: DataFrame) -> DataFrame:
    """Add the file metadata columns required by :func:`claim_new_rows` to a file scan."""
    return df.withColumns(
        {
            "file": col("_metadata.file_path"),
            "file_bytes": col("_metadata.file_size"),
            "file_row": col("_metadata.row_index"),
        }
    )


def claim_new_rows(
    source_df: DataFrame, previous_loads: Sequence[Location], staging_dir: Location
) -> Backlog | None:
    """Return the rows not yet loaded, or None, and write their ledger to ``staging_dir``.

    ``source_df`` may exclude a file's latest arrivals, which a later load then picks up.
    """
    spark = source_df.sparkSession
    arrival_us = unix_micros("arrived_at")

    def read_ledgers(loads: Sequence[Location]) -> DataFrame:
        return spark.read.schema(_LEDGER_SCHEMA).parquet(
            *((load / _LEDGER_PATH).pattern for load in loads)
        )

    arrivals_df = source_df.select("file", "file_bytes", arrival_us.alias("arrival_us"))
    loaded_df = read_ledgers(previous_loads).select("file", "through_us")
    high_water_mark = F.max("through_us")
    observation = Observation()
    ledger_df = (
        arrivals_df.unionByName(loaded_df, allowMissingColumns=True)
        .groupBy("file")
        .agg(
            high_water_mark.alias("after_us"),
            greatest(F.min("arrival_us"), high_water_mark + 1).alias("from_us"),
            F.max("arrival_us").alias("through_us"),
            F.max("file_bytes").alias("file_bytes"),
        )
        .filter(col("through_us") >= col("from_us"))
        .observe(
            observation,
            F.min("from_us").alias("first_us"),
            F.max("through_us").alias("last_us"),
            F.sum("file_bytes").alias("file_bytes"),
        )
    )
    ledger_df.write.parquet((staging_dir / _LEDGER_PATH).path)
    if observation.get["first_us"] is None:
        return None
    if previous_loads:
        # A literal lower bound can be pushed down to skip data older than all of the new rows.
        lower_bound = timestamp_micros(lit(observation.get["first_us"]))
        recent_df = source_df.filter(col("arrived_at") >= lower_bound)
        new_ledger_df = read_ledgers([staging_dir]).drop("through_us")
        joined_df = lookup_join(
            recent_df, new_ledger_df, "file", spread_by=["file_row"], how="inner"
        )
        source_df = joined_df.filter(
            isnull("after_us") | (arrival_us > col("after_us"))
        )
    return Backlog(
        source_df.drop("file", "file_bytes", "file_row", "after_us"), **observation.get
    )
