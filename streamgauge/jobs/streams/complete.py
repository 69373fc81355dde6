"""Windowed counts in complete mode: late rows are kept and every trigger emits the full result.

Because each batch rewrites the full result, these streams process any backlog in a single batch.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    count,
    lit,
    timestamp_micros,
    unix_micros,
)

from streamgauge.functions.clock import DAY, to_micros
from streamgauge.operators.windows import (
    count_per_start,
    count_per_window,
    event_window,
    with_watermark,
)
from streamgauge.sources.schemas import BASE_TABLE, ERROR_TABLES, LOGIN_TABLES
from streamgauge.sources.tables import read_tables, stream_table, stream_tables
from streamgauge.sources.workspace import new_unique_folder, get_job_folder
from streamgauge.streaming.runner import Stream
from streamgauge.streaming.settings import (
    DEFAULT_SETTINGS,
    TWO_NODE_SETTINGS,
    StreamSettings,
)

# Uses 4,096 HyperLogLog++ registers per window, for a standard error of 1.6%.
APPROX_DISTINCT_RSD = 0.02


def window_count_complete(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: StreamSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Count the base table's events per minute and id, without ever evicting state."""
    counts = count_per_start(stream_table(spark, data_dir, BASE_TABLE, paced=False))
    return _final_result("window_count_complete", counts, output_dir, settings)


def union_window_complete(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: StreamSettings = TWO_NODE_SETTINGS,
) -> DataFrame:
    """Count the union of on-time and late errors per minute and id.

    The stream has a watermark, but complete mode ignores it: rows arriving a day late are still
    counted, and state is never evicted.
    """
    errors = stream_tables(spark, data_dir, ERROR_TABLES, paced=False)
    counts = count_per_window(with_watermark(errors))
    return _final_result("union_window_complete", counts, output_dir, settings)


def recent_window_counts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: StreamSettings = DEFAULT_SETTINGS,
    horizon: timedelta = DAY,
) -> DataFrame:
    """Count logins within ``horizon`` per minute and id, keeping older rows out of state.

    The horizon is measured back from the latest arrival when the stream starts. Complete mode never
    evicts state, so each run starts with empty state instead of resuming from a checkpoint.
    """
    static_logins = read_tables(spark, data_dir, LOGIN_TABLES)
    (latest_arrival_us,) = static_logins.agg(unix_micros(F.max("arrived_at"))).first()
    cutoff = timestamp_micros(
        lit(latest_arrival_us).cast("bigint") - to_micros(horizon)
    )
    logins = stream_tables(spark, data_dir, LOGIN_TABLES, paced=False)
    counts = count_per_start(logins.filter(col("event_time") > cutoff))
    name = "recent_window_counts"
    folder = new_unique_folder(spark, name, output_dir)
    return Stream(name, counts, folder, "complete", settings).drain_to_table()


def approx_window_ids(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: StreamSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Estimate the distinct ids with errors per minute, using one fixed-size sketch per window."""
    estimates = (
        stream_tables(spark, data_dir, ERROR_TABLES, paced=False)
        .groupBy(event_window())
        .agg(
            count("*").alias("row_count"),
            approx_count_distinct("id", APPROX_DISTINCT_RSD).alias("approx_ids"),
        )
        .select("window.start", "row_count", "approx_ids")
    )
    return _final_result("approx_window_ids", estimates, output_dir, settings)


def _final_result(
    name: str, df: DataFrame, output_dir: str | None, settings: StreamSettings
) -> DataFrame:
    folder = get_job_folder(df.sparkSession, name, output_dir)
    return Stream(name, df, folder, "complete", settings).drain_to_table()
