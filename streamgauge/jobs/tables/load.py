"""Incremental loading of the event tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count, lit

from streamgauge.functions.clock import HOUR, floor_timestamp
from streamgauge.operators.arrivals import event_totals, split_at_last_hour
from streamgauge.session import run_concurrently
from streamgauge.sources.ledger import claim_new_rows, with_source_file
from streamgauge.sources.schemas import EVENT_TABLES, SCHEMAS
from streamgauge.sources.stored import COMMIT, AppendTable
from streamgauge.sources.tables import read_with_inferred_schema, union_all
from streamgauge.sources.workspace import get_job_folder


def load_new_rows(
    source_df: DataFrame, table: AppendTable, commit: int | None = None
) -> int:
    """Append the source rows that have not been loaded yet, and return the commit number.

    ``source_df`` must be tagged by ``with_source_file``. The source file ledger and the added row
    count are committed together with the rows, so a repeated or interrupted load creates no
    duplicates.
    """
    staging_dir = table.location.draft()
    observation = Observation()
    backlog = claim_new_rows(
        source_df, list(map(table.folder, table.commits())), staging_dir
    )
    if backlog:
        table.write_into(
            staging_dir, backlog.rows.observe(observation, count("*").alias("rows"))
        )
    return table.publish(
        staging_dir, commit, observation.get if backlog else {"rows": 0}
    )


def load_event_tables(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Copy the five event tables into target tables in three incremental loads.

    The first run loads the completed hours, the second loads the latest hour, and the third finds
    no new rows. Returns totals of the loaded rows per table, arrival hour and run number.
    """
    folder = get_job_folder(spark, "load_event_tables", output_dir)

    def load_table(name: str) -> DataFrame:
        table = AppendTable(folder / name, SCHEMAS[name])
        raw_df = read_with_inferred_schema(spark, data_dir, name)
        table.require_columns(raw_df)
        all_hours_df = with_source_file(raw_df)
        completed_hours_df, _ = split_at_last_hour(all_hours_df)
        for source_df in (completed_hours_df, all_hours_df, all_hours_df):
            load_new_rows(source_df, table)
        return table.read(with_commit=True).withColumn("table_name", lit(name))

    loaded_df = union_all(run_concurrently(spark, load_table, EVENT_TABLES))
    return loaded_df.groupBy(
        "table_name",
        floor_timestamp("arrived_at", HOUR).alias("arrival_hour"),
        col(COMMIT).cast("int").alias("run_no"),
    ).agg(*event_totals())
