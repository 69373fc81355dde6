"""Validate, preview and profile the input tables before starting any streams."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    desc_nulls_last,
    inline,
    isnull,
    lit,
    row_number,
    struct,
)

from streamgauge.functions.text import ascii_lower, is_valid_identifier, schema_name
from streamgauge.operators.lookup import lookup_join
from streamgauge.sources import catalog
from streamgauge.sources.schemas import BASE_TABLE, EVENT_TABLES
from streamgauge.sources.tables import (
    read_table,
    validate_tables,
    table_location,
    union_all,
)
from streamgauge.sources.workspace import new_unique_folder

PREVIEW_ROWS = 10


def verify_event_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the five event tables exist, and report the volume and freshness of each.

    A missing table or column raises an error; an empty table is reported with zero counts.
    """
    validate_tables(spark, data_dir, EVENT_TABLES)
    return union_all(
        read_table(spark, data_dir, name).agg(
            lit(name).alias("table_name"),
            count("*").alias("row_count"),
            count_if(isnull("id")).alias("null_ids"),
            count_if(isnull("event_time")).alias("null_times"),
            count_distinct("id").alias("id_count"),
            count_distinct("arrived_at").alias("insert_count"),
            F.min("event_time").alias("min_event_time"),
            F.max("event_time").alias("max_event_time"),
            F.max("arrived_at").alias("last_arrival"),
        )
        for name in EVENT_TABLES
    )


def preview_newest_events(
    spark: SparkSession, data_dir: str, num_rows: int = PREVIEW_ROWS
) -> DataFrame:
    """Return the most recently arrived rows of each event table, numbered newest first."""
    newest_first = [
        desc("arrived_at"),
        desc_nulls_last("event_time"),
        asc_nulls_last("id"),
        asc_nulls_last("event_type"),
    ]

    def get_latest_events(name: str) -> DataFrame:
        events_df = read_table(spark, data_dir, name).withColumn(
            "table_name", lit(name)
        )
        if "event_type" not in events_df.columns:
            events_df = events_df.withColumn("event_type", lit(None).cast("string"))
        return events_df.orderBy(*newest_first).limit(num_rows)

    row_no = row_number().over(Window.partitionBy("table_name").orderBy(*newest_first))
    return union_all(map(get_latest_events, EVENT_TABLES)).select(
        "table_name",
        row_no.alias("row_no"),
        "id",
        "event_time",
        "event_type",
        "arrived_at",
    )


def profile_columns(spark: SparkSession, table: str) -> DataFrame:
    """Return the data type and row, non-null and distinct counts per column of a catalog table."""

    def build_profile(position: int, name: str, data_type: str) -> Column:
        column = col(catalog.quote_identifier(name))
        return struct(
            lit(name).alias("column_name"),
            lit(position).alias("column_no"),
            lit(data_type).alias("data_type"),
            count("*").alias("row_count"),
            count(column).alias("filled_rows"),
            count_distinct(column).alias("distinct_values"),
        )

    indexed_columns = enumerate(catalog.describe_columns(spark, table).items(), start=1)
    profiles = array(
        *(build_profile(position, *column) for position, column in indexed_columns)
    )
    return spark.table(table).agg(profiles.alias("profiles")).select(inline("profiles"))


def snapshot_input_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    table: str | None = None,
) -> DataFrame:
    """Snapshot the base table's ids and event times to a catalog table, and profile its columns.

    This is idempotent: an existing ``table`` is never modified, so repeated calls profile the
    first snapshot. The default table name is derived from the base table's location.
    """
    source_id = uuid.uuid5(
        uuid.NAMESPACE_URL, table_location(spark, data_dir, BASE_TABLE).uri
    )
    table = table or catalog.quote_identifier(
        spark.catalog.currentDatabase(), f"input_snapshot_{source_id.hex}"
    )
    snapshot_df = read_table(spark, data_dir, BASE_TABLE).select("id", "event_time")
    for attempt in ("first", "repeated"):
        location = new_unique_folder(spark, f"{attempt}_snapshot", output_dir)
        catalog.create_table_from(table, snapshot_df, location)
    return profile_columns(spark, table)


def check_schema_names(accounts_df: DataFrame) -> DataFrame:
    """Return each account's schema name, whether it is valid, and how many accounts share it.

    Catalogs are case-insensitive, and building the event tables resets the schema, so users with
    colliding names would drop each other's tables.
    """
    names_df = accounts_df.select("id", schema_name("user_name").alias("schema_name"))
    names_df = names_df.withColumn("folded", ascii_lower("schema_name"))
    counts_df = (
        names_df.dropna(subset="folded")
        .groupBy("folded")
        .agg(count("*").alias("shared_by"))
    )
    is_valid = is_valid_identifier(col("schema_name")).alias("is_plain")
    joined_df = lookup_join(names_df, counts_df, "folded", spread_by=["id"])
    return joined_df.select("id", "schema_name", is_valid, "shared_by")


def clean_schema_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each user's schema name is invalid or collides with another user's."""
    return check_schema_names(read_table(spark, data_dir, "accounts"))
