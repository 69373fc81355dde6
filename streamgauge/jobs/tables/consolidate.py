"""Consolidate valid events into one date-partitioned table and quarantine invalid rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, isnull, lit, when

from streamgauge.functions.clock import utc_date
from streamgauge.functions.text import normalize_label
from streamgauge.sources.schemas import EVENT_TYPE_BY_TABLE
from streamgauge.sources.stored import NULL_PARTITION, SnapshotTable
from streamgauge.sources.tables import read_table, union_all
from streamgauge.sources.workspace import get_job_folder

VALID_STATUS = "ok"


def with_validation_status(events_df: DataFrame, expected_type: str) -> DataFrame:
    """Add a ``verdict`` column with the first failed check, or ``ok``. Lateness is not checked."""
    return events_df.withColumn(
        "verdict",
        when(isnull("event_time"), "no_time")
        .when(isnull("id"), "no_id")
        .when(
            (col("event_type") == expected_type)
            | (normalize_label("event_type") == expected_type),
            VALID_STATUS,
        )
        .otherwise("wrong_type"),
    )


def consolidate_events(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Union the on-time and late tables into one clean table, quarantining invalid rows unchanged.

    Both outputs are overwritten on each run. Returns row counts per source, verdict and date.
    """
    validated_df = union_all(
        with_validation_status(
            read_table(spark, data_dir, name), expected_type
        ).withColumns({"source_table": lit(name), "kind": lit(expected_type)})
        for name, expected_type in EVENT_TYPE_BY_TABLE.items()
    )
    is_valid = col("verdict") == VALID_STATUS
    event_date = utc_date("event_time")
    output_df = validated_df.withColumns(
        {
            "event_type": when(is_valid, col("kind")).otherwise(col("event_type")),
            "event_date": when(is_valid, event_date),
        }
    ).drop("kind")

    # Write both tables in one pass: the null date partition becomes the quarantine table.
    folder = get_job_folder(spark, "consolidate_events", output_dir)
    events_table = SnapshotTable(
        folder / "events", output_df.schema, partition_by="event_date"
    )
    quarantine_table = SnapshotTable(
        folder / "quarantine", output_df.drop("event_date").schema
    )
    staging_dir = events_table.write_into(
        folder.draft(), output_df.hint("rebalance", "event_date")
    )
    null_partition_dir = staging_dir / f"event_date={NULL_PARTITION}"
    null_partition_dir.make_folder()
    quarantine_table.adopt(null_partition_dir)
    events_table.adopt(staging_dir)

    written_df = union_all(
        [
            events_table.read(),
            quarantine_table.read().withColumn("event_date", event_date),
        ]
    )
    return written_df.groupBy("source_table", "verdict", "event_date").agg(
        count("*").alias("row_count")
    )
