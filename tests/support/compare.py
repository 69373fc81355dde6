"""Helpers for comparing a job's output with reference SQL run over the same files."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import SparkSession

from streamgauge.jobs import Job
from streamgauge.jobs.crosscheck import equivalent_sql, deterministic_columns_sql


def run_sql(data_dir: str | Path, sql: str) -> pa.Table:
    """Run SQL in DuckDB, with each Parquet table in `data_dir` registered as a view."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "**" / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files), hive_partitioning=False).create_view(
                path.stem
            )
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(
    job: Job, spark: SparkSession, data_dir: str | Path, **options
) -> pa.Table:
    """Run a job, check the columns covered by its reference SQL, and return the full result."""
    actual = job(spark, str(data_dir), **options).toArrow()
    full_sql = equivalent_sql(job)
    expected = run_sql(data_dir, full_sql or deterministic_columns_sql(job))
    assert_same_rows(
        actual if full_sql else actual.select(expected.column_names), expected
    )
    return actual


def assert_same_rows(found: pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order and float rounding errors."""
    assert _column_types(found) == _column_types(expected)
    assert (
        found.num_rows == expected.num_rows
    ), f"{found.num_rows} rows, not {expected.num_rows}"
    for found_row, expected_row in zip(_sorted_rows(found), _sorted_rows(expected)):
        rows_match = all(map(_values_match, found_row.values(), expected_row.values()))
        assert rows_match, f"found {found_row}, expected {expected_row}"


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, _type_name(field.type)) for field in table.schema]


def _type_name(data_type: pa.DataType) -> str:
    return (
        "instant"
        if pa.types.is_timestamp(data_type) and data_type.tz
        else str(data_type)
    )


def _sorted_rows(table: pa.Table) -> list[dict]:
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by(
        [(field.name, "ascending") for field in sort_fields]
    ).to_pylist()


def _values_match(found: object, expected: object) -> bool:
    if isinstance(found, float) and isinstance(expected, float):
        return math.isclose(found, expected, rel_tol=1e-8, abs_tol=1e-9)
    return found == expected
