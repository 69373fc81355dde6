"""Migrate a stateful count to a different number of state partitions.

The partition count is fixed in the checkpoint, so a restart cannot change it. Instead, the old
stream's state is read as a table and used to seed a new stream with its own checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from streamgauge.jobs.streams.introspection import read_state_counts
from streamgauge.jobs.tables.load import load_new_rows
from streamgauge.operators.arrivals import split_at_last_hour
from streamgauge.operators.windows import count_per_window, with_window_start
from streamgauge.sources.ledger import with_source_file
from streamgauge.sources.schemas import BASE_TABLE, ERROR_TABLES, SCHEMAS
from streamgauge.sources.stored import COMMIT, AppendTable
from streamgauge.sources.tables import read_table, stream_files, union_all
from streamgauge.sources.workspace import get_job_folder
from streamgauge.streaming.runner import Stream
from streamgauge.streaming.settings import TWO_NODE_SETTINGS, StreamSettings
from streamgauge.streaming.sinks import NOOP_SINK

SPARK_DEFAULTS = StreamSettings(state_store="default", shuffle_partitions=200)


def resume_counts(state_df: DataFrame, events_df: DataFrame) -> DataFrame:
    """Return the migrated ``carried_count`` and updated ``count`` per ``start`` and ``id``."""
    increments_df = with_window_start(events_df).select(
        "start", "id", lit(0).alias("carried_count"), lit(1).alias("count")
    )
    initial_counts_df = state_df.select(
        col("window_start").alias("start"),
        "id",
        col("count").alias("carried_count"),
        "count",
    )
    sum_exprs = (F.sum(name).alias(name) for name in ("carried_count", "count"))
    return (
        initial_counts_df.unionByName(increments_df)
        .groupBy("start", "id")
        .agg(*sum_exprs)
    )


def resize_stream_state(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: StreamSettings = TWO_NODE_SETTINGS,
    old_settings: StreamSettings = SPARK_DEFAULTS,
) -> DataFrame:
    """Migrate the complete-mode error count from 200 state partitions to 8, preserving its counts.

    The old stream processes the completed arrival hours and stops. The new stream is seeded with
    its state and reads only the remaining rows. A rerun resumes only the new stream.
    """
    folder = get_job_folder(spark, "resize_stream_state", output_dir)
    source_dfs = (
        with_source_file(read_table(spark, data_dir, name)) for name in ERROR_TABLES
    )
    errors_df = union_all(source_dfs).drop("event_type")
    # Commit 0 is the old stream's input, and all later commits are the new stream's.
    arrivals = AppendTable(folder / "arrivals", SCHEMAS[BASE_TABLE])
    if not arrivals.has(0):
        load_new_rows(split_at_last_hour(errors_df)[0], arrivals, commit=0)
    load_new_rows(errors_df, arrivals)

    def stream_commits(glob: str) -> DataFrame:
        return stream_files(
            arrivals.location, arrivals.schema, paced=False, only=f"{COMMIT}={glob}"
        )

    counts_df = count_per_window(stream_commits("0"))
    # Unload the old stream's state, which would otherwise fill the heap the new stream needs.
    old_stream = Stream(
        "before_resizing",
        counts_df,
        folder / "old",
        "complete",
        old_settings,
        unload_state=True,
    )
    state_table = AppendTable(folder / "carried", counts_df.schema)
    if not state_table.commits():
        old_settings.confirm(spark, old_stream.drain(NOOP_SINK))
        state_table.append(read_state_counts(old_stream).drop("state_partition"))

    resumed_df = resume_counts(state_table.stream(), stream_commits("[1-9]*"))
    new_stream = Stream(
        "after_resizing", resumed_df, folder / "new", "complete", settings
    )
    output_table, sink = new_stream.result_table()
    settings.confirm(spark, new_stream.drain(sink))
    return output_table.read()
