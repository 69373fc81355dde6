"""Find errors with no login for the same id in the preceding hour.

A stream-stream outer join would compare each error with every login for its id. Only two logins
are needed to determine a match: the first in the error's clock hour and the last in the previous
hour. The stream therefore only buffers each minute until both watermarks have passed it, and the
sink looks up those two logins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    isnotnull,
    isnull,
    least,
    lit,
    sequence,
    stack,
    when,
)

from streamgauge.functions.clock import shift_timestamp, time_bucket_index
from streamgauge.jobs.streams.correlate import (
    LOOKBACK,
    TABLES,
    filter_on_time_events,
    build_on_time_replay,
)
from streamgauge.operators.lookup import lookup_join
from streamgauge.operators.windows import (
    WATERMARK_DELAY,
    WINDOW,
    event_window,
    with_watermark,
)
from streamgauge.sources.stored import AppendTable, SnapshotTable
from streamgauge.sources.tables import read_table, row_origin_hash, union_all
from streamgauge.sources.workspace import get_job_folder
from streamgauge.streaming.runner import Stream
from streamgauge.streaming.settings import DEFAULT_SETTINGS, StreamSettings
from streamgauge.streaming.sinks import BatchSink, merge_sink

FINALIZATION_MARGIN = WATERMARK_DELAY + WINDOW

# Cap the duplicate errors sharing a state row, so that no single task has to write them all.
COPIES_PER_ROW = 65_536


def aggregate_finalized_minutes(
    errors_df: DataFrame, logins_df: DataFrame
) -> DataFrame:
    """Aggregate two file streams by minute, finalizing each once both watermarks have passed it.

    Errors have an ``origin`` and are all retained, with duplicates counted in ``copies``. Logins
    have a null ``origin`` and are reduced to the ``first`` and ``last`` event time per id and
    minute.
    """
    events_df = union_all(
        [
            with_watermark(
                errors_df.withColumn("origin", row_origin_hash(COPIES_PER_ROW))
            ),
            with_watermark(logins_df.select("id", "event_time")),
        ]
    )
    error_time = when(isnotnull("origin"), col("event_time")).alias(
        "error_time", metadata={}
    )
    return (
        events_df.groupBy(event_window(), "id", error_time, "arrived_at", "origin")
        .agg(
            F.min("event_time").alias("first"),
            F.max("event_time").alias("last"),
            count("*").alias("copies"),
        )
        .drop("window", "error_time")
    )


def carry_logins(stored: DataFrame, settled: DataFrame) -> DataFrame:
    """Union newly finalized minutes with each id's latest stored login within the lookback."""
    lookback_cutoff = stored.agg(shift_timestamp(F.max("last"), -LOOKBACK)).scalar()
    latest_logins_df = (
        stored.filter(isnull("origin") & (col("last") >= lookback_cutoff))
        .groupBy("id")
        .agg(F.max("last").alias("first"), F.max("last").alias("last"))
    )
    return union_all([latest_logins_df, settled])


def find_unmatched_errors(settled: DataFrame) -> DataFrame:
    """Return errors with no login for the same id in the preceding hour.

    ``settled`` holds the output of :func:`aggregate_finalized_minutes`.
    """
    events_df = settled.withColumn("hour", time_bucket_index("first", LOOKBACK))
    hour = col("hour")
    null_ts = lit(None).cast("timestamp_ltz")
    current_and_next_hour = stack(
        lit(2), hour, "first", null_ts, hour + 1, null_ts, "last"
    )
    login_bounds_df = (
        events_df.filter(isnull("origin"))
        .select("id", current_and_next_hour.alias("hour", "opening", "preceding"))
        .groupBy("id", "hour")
        .agg(F.min("opening").alias("opening"), F.max("preceding").alias("preceding"))
    )

    errors_df = events_df.filter(isnotnull("origin")).withColumnRenamed(
        "first", "event_time"
    )
    ts = col("event_time")
    has_login = (col("opening") <= ts) | (
        col("preceding") >= shift_timestamp(ts, -LOOKBACK)
    )
    return (
        lookup_join(
            errors_df,
            login_bounds_df,
            "id",
            "hour",
            spread_by=["origin", ts, "arrived_at"],
        )
        .filter(~has_login.eqNullSafe(True))
        .withColumn("copy", explode(sequence(lit(1), "copies")))
        .select("id", "event_time", "arrived_at")
    )


def make_unmatched_errors_sink(
    settled: SnapshotTable, output_table: AppendTable
) -> BatchSink:
    """Create an idempotent sink that appends each micro-batch's unmatched errors.

    The sink expects the output of :func:`aggregate_finalized_minutes`.
    """
    merge_batch = merge_sink(settled, carry_logins)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        merge_batch(batch_df, batch_id)
        if not output_table.has(batch_id):
            output_table.append(find_unmatched_errors(settled.read()), batch_id)

    return write_batch


def errors_without_login(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: StreamSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Find errors with no login for the same id in the preceding hour.

    Results end eleven minutes before the slower stream's latest event, because later errors are
    not considered final.
    """
    name = "errors_without_login"
    folder = get_job_folder(spark, name, output_dir)
    replay = build_on_time_replay(folder, data_dir)
    errors_df, logins_df = replay.streams()
    stream = Stream(
        name,
        aggregate_finalized_minutes(errors_df, logins_df),
        folder,
        "append",
        settings,
        replay,
    )
    output_table = AppendTable(stream.result, errors_df.schema)
    stream.drain(
        make_unmatched_errors_sink(
            SnapshotTable(folder / "settled", stream.rows.schema), output_table
        )
    )

    max_event_times = (
        filter_on_time_events(read_table(spark, data_dir, table))
        .agg(F.max("event_time"))
        .scalar()
        for table in TABLES
    )
    finalization_cutoff = shift_timestamp(least(*max_event_times), -FINALIZATION_MARGIN)
    return output_table.read().filter(col("event_time") < finalization_cutoff)
