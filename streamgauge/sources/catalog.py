"""Helpers for managing schemas and tables in the session catalog.

Tables are created as external tables, so dropping one never deletes its files.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import current_user

from streamgauge.functions.text import schema_name
from streamgauge.sources.files import Location
from streamgauge.sources.tables import MissingTableError, file_stream_reader


def quote_identifier(*parts: str) -> str:
    """Escape and backtick-quote each part of an optionally qualified SQL identifier."""
    return ".".join("`" + part.replace("`", "``") + "`" for part in parts)


def get_user_schema_name(spark: SparkSession) -> str:
    """Return the name of the schema containing the current user's event tables."""
    return spark.range(1).select(schema_name(current_user())).first()[0]


def reset_schema(name: str, location: Location) -> None:
    """Drop the schema and its tables if it exists, recreate it and set it as the current schema.

    Files of the external tables created by this module are preserved. Spark does delete the
    files of any managed table that was added to the schema manually.
    """
    spark = location.spark
    spark.sql(f"DROP SCHEMA IF EXISTS {quote_identifier(name)} CASCADE")
    spark.sql(
        f"CREATE SCHEMA {quote_identifier(name)} LOCATION :path",
        {"path": location.path},
    )
    spark.catalog.setCurrentDatabase(quote_identifier(name))


def use_schema(
    spark: SparkSession, schema: str, required_tables: Iterable[str]
) -> None:
    """Set the current schema and raise ``MissingTableError`` if a required table is missing."""
    spark.catalog.setCurrentDatabase(quote_identifier(schema))
    existing = sorted(
        table.name for table in spark.catalog.listTables() if not table.isTemporary
    )
    for name in required_tables:
        if name not in existing:
            raise MissingTableError(
                name, f"schema {spark.catalog.currentDatabase()}", existing
            )


def stream(spark: SparkSession, table: str) -> DataFrame:
    """Read a catalog table as a stream of existing and newly appended rows."""
    return file_stream_reader(spark).table(table)


def create_table_from(table: str, df: DataFrame, location: Location) -> None:
    """Create an external Parquet table from a DataFrame, unless the table already exists."""
    df.write.saveAsTable(table, format="parquet", mode="ignore", path=location.path)


def create_event_table(table: str, event_type: str, location: Location) -> None:
    """Create an empty event table with the given default for its ``event_type`` column."""
    location.make_folder()
    location.spark.sql(
        f"CREATE TABLE {table} "
        "(id BIGINT, event_time TIMESTAMP_LTZ, event_type STRING DEFAULT :event_type) "
        "USING parquet LOCATION :path",
        {"event_type": event_type, "path": location.path},
    )


def describe_columns(spark: SparkSession, table: str) -> dict[str, str]:
    """Return a mapping of column names to catalog data types, in column order."""
    return {
        column.name: column.dataType.lower()
        for column in spark.catalog.listColumns(table)
    }
