"""Batch and streaming readers for the input tables.

Each table is stored in the data directory as ``NAME.parquet``, either a file or a directory.
"""

from __future__ import annotations

import io
from collections.abc import Iterable, Mapping
from functools import reduce
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from streamgauge.functions.numbers import floor_div
from streamgauge.session import run_concurrently
from streamgauge.sources.files import Location
from streamgauge.sources.schemas import SCHEMAS, SchemaMismatchError, diff_schemas

SUFFIX = ".parquet"
BYTES_PER_TASK = 128 * 1024 * 1024


class MissingTableError(LookupError):
    """Raised when a required table is not found."""

    def __init__(self, name: str, place: str, existing_tables: Iterable[str]) -> None:
        table_list = ", ".join(existing_tables) or "no tables"
        super().__init__(
            f"table {name} is missing from {place}, which holds: {table_list}"
        )


def table_location(spark: SparkSession, data_dir: str, name: str) -> Location:
    return Location(spark, data_dir) / f"{name}{SUFFIX}"


def list_tables(spark: SparkSession, data_dir: str) -> list[str]:
    """List the table names in a data directory."""
    names = Location(spark, data_dir).names()
    return [name.removesuffix(SUFFIX) for name in names if name.endswith(SUFFIX)]


def read_with_inferred_schema(
    spark: SparkSession, data_dir: str, name: str
) -> DataFrame:
    """Read a table with its inferred schema, for validation against the declared schema."""
    return spark.read.parquet(table_location(spark, data_dir, name).pattern)


def validate_tables(spark: SparkSession, data_dir: str, names: Iterable[str]) -> None:
    """Raise a descriptive error if any table is missing or does not match its declared schema."""
    existing_tables = list_tables(spark, data_dir)

    def validate_table(name: str) -> None:
        if name not in existing_tables:
            raise MissingTableError(name, data_dir, existing_tables)
        actual_schema = read_with_inferred_schema(spark, data_dir, name).schema
        if mismatches := diff_schemas(SCHEMAS[name], actual_schema, allow_extra=True):
            raise SchemaMismatchError(
                f"table {name} in {data_dir}: {'; '.join(mismatches)}"
            )

    run_concurrently(spark, validate_table, names)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table as a batch DataFrame using its declared schema."""
    schema = SCHEMAS[name]
    location = table_location(spark, data_dir, name)
    return spark.read.schema(schema).parquet(location.pattern).select(*schema.names)


def read_tables(spark: SparkSession, data_dir: str, names: Iterable[str]) -> DataFrame:
    """Read and union event tables, adding ``table_name`` and ``origin`` columns."""
    return union_all(
        read_table(spark, data_dir, name).withColumns(
            {"table_name": lit(name), "origin": row_origin_hash()}
        )
        for name in names
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def create_small_df(
    spark: SparkSession, records: Iterable[Mapping[str, Any]], columns: StructType | str
) -> DataFrame:
    """Create a DataFrame from a few records, using Arrow to avoid starting Python workers."""
    schema = StructType.fromDDL(columns) if isinstance(columns, str) else columns
    table = pa.Table.from_pylist(list(records), to_arrow_schema(schema))
    return spark.createDataFrame(table, schema)


def to_parquet_bytes(records: Iterable[Mapping[str, Any]], schema: StructType) -> bytes:
    """Serialize a small number of records to Parquet in memory."""
    buffer = io.BytesIO()
    pq.write_table(pa.Table.from_pylist(list(records), to_arrow_schema(schema)), buffer)
    return buffer.getvalue()


def row_origin_hash(rows_per_block: int = 1) -> Column:
    """Hash a row's file path and index, distinguishing duplicates consistently across retries.

    Each block of ``rows_per_block`` consecutive rows shares the same hash.
    """
    return xxhash64(
        "_metadata.file_path", floor_div(col("_metadata.row_index"), rows_per_block)
    )


def target_batch_bytes(spark: SparkSession) -> int:
    """Return the target micro-batch input size in bytes: one full task per core."""
    return spark.sparkContext.defaultParallelism * BYTES_PER_TASK


def file_stream_reader(spark: SparkSession) -> DataStreamReader:
    """Return a stream reader for files of any age. By default, Spark skips those over a week old."""
    return spark.readStream.option("maxFileAge", "100000d")


def stream_files(
    location: Location,
    schema: StructType,
    *,
    paced: bool = True,
    only: str | None = None,
) -> DataFrame:
    """Stream a Parquet file or directory, optionally limited to entries matching the ``only`` glob.

    If ``paced`` is true, a backlog is rate-limited to micro-batches sized for the cluster.
    """
    spark = location.spark
    reader = (
        file_stream_reader(spark).schema(schema).option("recursiveFileLookup", True)
    )
    if paced:
        reader = reader.option("maxBytesPerTrigger", target_batch_bytes(spark))
    pattern = f"{location.pattern}/{only}" if only else location.pattern
    if location.is_file():
        # The file source rejects a single file path but accepts a glob that matches one file.
        pattern = f"{pattern[:-1]}[{pattern[-1]}]"
    return reader.parquet(pattern)


def stream_table(
    spark: SparkSession, data_dir: str, name: str, *, paced: bool = True
) -> DataFrame:
    """Stream a table's existing and newly appended rows using its declared schema."""
    return stream_files(
        table_location(spark, data_dir, name), SCHEMAS[name], paced=paced
    )


def stream_tables(
    spark: SparkSession, data_dir: str, names: Iterable[str], *, paced: bool = True
) -> DataFrame:
    """Read each table as a separate stream and union the results."""
    return union_all(stream_table(spark, data_dir, name, paced=paced) for name in names)
