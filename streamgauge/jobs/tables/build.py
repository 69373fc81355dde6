"""Create event tables and populate them with on-time and late events."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    lit,
    timestamp_micros,
    unix_micros,
    unix_millis,
)

from streamgauge.functions.clock import MINUTE, floor_timestamp
from streamgauge.session import job_group, run_concurrently
from streamgauge.sources import catalog
from streamgauge.sources.generator import (
    LOAD_PROFILES,
    WRITER_JOB_GROUP,
    inject_lateness,
)
from streamgauge.sources.schemas import BASE_TABLE, EVENT_TYPE_BY_TABLE
from streamgauge.sources.stored import AppendTable
from streamgauge.sources.tables import read_table, union_all
from streamgauge.sources.workspace import new_unique_folder, get_job_folder


def build_event_tables(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Reset the user's schema and derive the four event tables in it from the base table.

    Every base row is inserted once into each table, with its arrival time as the event time. In
    the two late tables, about one insert in twenty is backdated by a day. The schema remains the
    current schema so that streams can use unqualified table names. Returns row and distinct id
    counts per table and event minute.
    """
    folder = new_unique_folder(spark, "build_event_tables", output_dir)
    schema = catalog.get_user_schema_name(spark)
    catalog.reset_schema(schema, folder / "schema")
    base_table = catalog.quote_identifier(schema, BASE_TABLE)

    def build_table(name: str) -> DataFrame:
        table = catalog.quote_identifier(schema, name)
        catalog.create_event_table(table, EVENT_TYPE_BY_TABLE[name], folder / name)
        events_df = spark.table(base_table).select(
            "id", _derive_event_time(name), lit(EVENT_TYPE_BY_TABLE[name])
        )
        events_df.write.insertInto(table)
        return spark.table(table).withColumn("table_name", lit(name))

    with job_group(spark, WRITER_JOB_GROUP):
        base_df = read_table(spark, data_dir, BASE_TABLE)
        catalog.create_table_from(base_table, base_df, folder / BASE_TABLE)
        written_df = union_all(
            run_concurrently(spark, build_table, EVENT_TYPE_BY_TABLE)
        )

    event_minute = floor_timestamp("event_time", MINUTE).alias("event_minute")
    return written_df.groupBy("table_name", event_minute, "event_type").agg(
        count("*").alias("row_count"), count_distinct("id").alias("id_count")
    )


def generate_load_events(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append as many synthetic errors as the base table has rows to a streaming source table.

    Inserts ramp up to 200 events and are spaced five seconds apart, starting at the base table's
    earliest arrival time. Returns the events appended by this run, which are deterministic.
    """
    base_df = read_table(spark, data_dir, BASE_TABLE)
    row_count, start_us = base_df.agg(
        count("*"), unix_micros(F.min("arrived_at"))
    ).first()
    profile = LOAD_PROFILES["late_error_events"]
    events_df = profile.events(
        spark, profile.inserts_for(row_count), timestamp_micros(lit(start_us or 0))
    )

    table = AppendTable(
        get_job_folder(spark, "generate_load_events", output_dir), events_df.schema
    )
    with job_group(spark, WRITER_JOB_GROUP):
        commit = table.append(events_df)
    return table.read_commit(commit)


def _derive_event_time(table: str) -> Column:
    """Return the event time expression for base rows inserted into ``table``.

    The arrival timestamp acts as a pseudo-random seed, so all rows of an insert are late together
    and rebuilds are deterministic. The two late tables use different timestamp precisions so that
    they sample different inserts.
    """
    arrival = col("arrived_at")
    seed_fns = {"late_login_events": unix_millis, "late_error_events": unix_micros}
    return (
        inject_lateness(arrival, seed_fns[table](arrival))
        if table in seed_fns
        else arrival
    )
