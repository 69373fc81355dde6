"""Helpers for building, writing and collecting small test tables."""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Mapping
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from streamgauge.sources.schemas import SCHEMAS

# The night daylight saving time ends in the test session's time zone.
BASE_TIME = datetime(2024, 11, 3, 2, 0, tzinfo=timezone.utc)


def timestamp_at(**offset: float) -> datetime:
    """Return ``BASE_TIME`` plus an offset given as ``timedelta`` keyword arguments."""
    return BASE_TIME + timedelta(**offset)


def make_event(
    id: int | None, minute: float | None, arrival_minute: float | None = None
) -> dict:
    """Build an event with times in minutes after ``BASE_TIME``; arrival defaults to event time."""
    return {
        "id": id,
        "event_time": None if minute is None else timestamp_at(minutes=minute),
        "arrived_at": timestamp_at(
            minutes=minute if arrival_minute is None else arrival_minute
        ),
    }


def make_report(
    run_id: str, batch_id: int, state_rows: int | None = None, **overrides: object
) -> dict:
    """Build a progress report with realistic defaults for the non-nullable columns."""
    return {
        "query_id": f"query-of-{run_id}",
        "run_id": run_id,
        "batch_id": batch_id,
        "ts": timestamp_at(seconds=20 * (batch_id % 100_000)),
        "batch_duration_ms": 100,
        "num_input_rows": 10,
        "state_operators": (
            [] if state_rows is None else [{"num_rows_total": state_rows}]
        ),
        **overrides,
    }


def create_arrow_table(table_name: str, rows: Iterable[Mapping]) -> pa.Table:
    """Create an Arrow table with the named table's schema, filling missing columns with null."""
    return pa.Table.from_pylist(list(rows), to_arrow_schema(SCHEMAS[table_name]))


def create_df(
    spark: SparkSession, table_name: str, rows: Iterable[Mapping]
) -> DataFrame:
    return spark.createDataFrame(
        create_arrow_table(table_name, rows), SCHEMAS[table_name]
    )


def add_rows(data_dir: Path, **rows_by_table: Iterable[Mapping]) -> str:
    """Append one Parquet file per table to simulate an insert, and return the data directory."""
    for table_name, rows in rows_by_table.items():
        table_dir = data_dir / f"{table_name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            create_arrow_table(table_name, rows),
            table_dir / f"{uuid.uuid4().hex}.parquet",
        )
    return str(data_dir)


def records(df: DataFrame) -> list[dict]:
    """Collect rows as dictionaries with timezone-aware timestamps."""
    return df.toArrow().to_pylist()


def collect_sorted(df: DataFrame) -> list[tuple]:
    """Collect rows as tuples, sorted ascending by all columns with nulls first."""
    return [tuple(row.values()) for row in records(df.orderBy(*df.columns))]
