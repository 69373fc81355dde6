"""Append to the event tables in real time for streaming queries to consume."""

from __future__ import annotations

import time
from collections.abc import Callable
from datetime import timedelta
from functools import partial

from pyspark.sql import SparkSession

from streamgauge.session import job_group, run_concurrently
from streamgauge.sources import catalog
from streamgauge.sources.files import Location
from streamgauge.sources.generator import (
    INSERT_INTERVAL,
    LOAD_PROFILES,
    WRITER_JOB_GROUP,
    to_table_schema,
)
from streamgauge.sources.schemas import BASE_TABLE, EVENT_TYPE_BY_TABLE
from streamgauge.sources.stored import open_data_table
from streamgauge.sources.workspace import new_unique_folder

TWO_HOURS_OF_INSERTS = timedelta(hours=2) // INSERT_INTERVAL


def append_to_folder(
    spark: SparkSession,
    data_dir: str,
    inserts: int = TWO_HOURS_OF_INSERTS,
    interval: timedelta = INSERT_INTERVAL,
) -> None:
    """Append ``inserts`` batches to each of the five event tables in ``data_dir``, one per interval.

    Events use the current timestamp, except for the day-late inserts into the two late-data
    tables. Subsequent calls resume from each table's last commit.
    """
    tables = {
        name: open_data_table(Location(spark, data_dir), name) for name in LOAD_PROFILES
    }
    last_commits = {
        name: max(table.commits(), default=0) for name, table in tables.items()
    }

    def insert(name: str, step: int) -> None:
        commit_id = last_commits[name] + step
        tables[name].append(
            to_table_schema(LOAD_PROFILES[name].insert(spark, commit_id), name),
            commit_id,
        )

    _run_paced_inserts(spark, insert, inserts, interval)


def populate_user_schema(
    spark: SparkSession,
    output_dir: str | None = None,
    inserts: int = TWO_HOURS_OF_INSERTS,
    interval: timedelta = INSERT_INTERVAL,
) -> None:
    """Reset the user's catalog schema, create the five event tables in it, and append to them."""
    schema = catalog.get_user_schema_name(spark)
    folder = new_unique_folder(spark, "events", output_dir)
    tables = {name: catalog.quote_identifier(schema, name) for name in LOAD_PROFILES}
    catalog.reset_schema(schema, folder / "schema")
    empty_df = (
        LOAD_PROFILES[BASE_TABLE].insert(spark, 1).select("id", "event_time").limit(0)
    )
    catalog.create_table_from(tables[BASE_TABLE], empty_df, folder / BASE_TABLE)
    for name, event_type in EVENT_TYPE_BY_TABLE.items():
        catalog.create_event_table(tables[name], event_type, folder / name)

    def insert(name: str, step: int) -> None:
        columns = spark.table(tables[name]).columns
        LOAD_PROFILES[name].insert(spark, step).select(*columns).write.insertInto(
            tables[name]
        )

    _run_paced_inserts(spark, insert, inserts, interval)


def _run_paced_inserts(
    spark: SparkSession,
    insert: Callable[[str, int], None],
    num_steps: int,
    interval: timedelta,
) -> None:
    next_insert_at = time.monotonic()
    with job_group(spark, WRITER_JOB_GROUP):
        for step in range(1, num_steps + 1):
            time.sleep(max(0.0, next_insert_at - time.monotonic()))
            next_insert_at = time.monotonic() + interval.total_seconds()
            run_concurrently(spark, partial(insert, step=step), LOAD_PROFILES)
