"""Stream-stream join between errors and the logins that preceded them.

Spark stores all rows for a join key in one state partition, so hot ids are salted on both sides,
forming a salt grid. Salts are part of the state keys, so each period's grids are fixed before its
first row is streamed and persisted next to the checkpoint. An id that becomes hot is salted from
the next period onward.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count_if,
    explode,
    greatest,
    isnotnull,
    least,
    lit,
    pmod,
    sequence,
    sqrt,
    timestamp_micros,
)
from pyspark.sql.types import StructType

from streamgauge.functions.clock import (
    HOUR,
    to_micros,
    micros_between,
    time_bucket_index,
)
from streamgauge.operators.lookup import find_hot_keys, lookup_join
from streamgauge.operators.windows import WATERMARK_DELAY, with_watermark
from streamgauge.sources.files import Location
from streamgauge.sources.replay import Replay, cluster_sized
from streamgauge.sources.stored import AppendTable
from streamgauge.sources.tables import read_table, read_tables, row_origin_hash
from streamgauge.sources.workspace import get_job_folder
from streamgauge.streaming.runner import Stream
from streamgauge.streaming.settings import DEFAULT_SETTINGS, StreamSettings

TABLES = ("error_events", "login_events")

# Spark compares each row with all state rows for its key. Adding a time bucket of this length to
# the key keeps comparisons close to the number of matches, however much history a batch spans.
LOOKBACK = HOUR

_SALTED_JOIN_KEYS = ("id", "period", "error_salt", "login_salt")
_SALT_GRID_SCHEMA = "id bigint, period bigint, error_salts bigint, login_salts bigint"


def filter_on_time_events(events: DataFrame) -> DataFrame:
    """Keep events with an id that the watermark cannot drop, regardless of batch boundaries."""
    delay_us = micros_between("event_time", "arrived_at")
    return events.filter(
        isnotnull("id") & (delay_us >= 0) & (delay_us < to_micros(WATERMARK_DELAY))
    )


def build_on_time_replay(folder: Location, data_dir: str) -> Replay:
    """Build a replay of errors and logins, in that order, using :func:`filter_on_time_events`."""
    tables = {
        name: filter_on_time_events(read_table(folder.spark, data_dir, name))
        for name in TABLES
    }
    return Replay(
        folder / "arrivals", tables, ["id", "event_time", "arrived_at"], cluster_sized
    )


def compute_salt_grids(events: DataFrame, partitions: int) -> DataFrame:
    """Return the hot ids across both tables, with their salt counts and ``first_period``.

    Each row is replicated once per salt on the other side. The two salt counts are chosen so that
    their product covers the required number of splits and their ratio matches the id's ratio of
    errors to logins. This minimizes replication: the average factor is at most about the square
    root of the number of splits.
    """
    is_error = col("table_name") == TABLES[0]
    extra_aggs = [
        (count_if(is_error) / greatest(count_if(~is_error), lit(1))).alias("ratio"),
        F.min(_period()).alias("first_period"),
    ]
    num_splits = col("pieces")
    ideal_salts = F.round(sqrt(num_splits * col("ratio"))).cast("bigint")
    error_salts = least(greatest(ideal_salts, lit(1)), num_splits)
    return find_hot_keys(
        events, "id", partitions=partitions, figures=extra_aggs
    ).select(
        col("heavy_id").alias("id"),
        error_salts.alias("error_salts"),
        ceil(num_splits / error_salts).alias("login_salts"),
        "first_period",
    )


def extend_salt_grids(grids: AppendTable, events: DataFrame, partitions: int) -> None:
    """Append salt grids for new periods, based on the id distribution since the last update."""
    last_fixed_period = grids.last_record()
    start_period = col("first_period")
    if last_fixed_period is not None:
        cutoff = timestamp_micros(lit((last_fixed_period - 1) * to_micros(LOOKBACK)))
        events = events.filter(col("event_time") >= cutoff)
        start_period = greatest(start_period, lit(last_fixed_period + 1))
    (end_period,) = events.agg(F.max(_period()) + 1).first()
    if end_period not in (None, last_fixed_period):
        exploded_periods = explode(sequence(start_period, lit(end_period)))
        new_grids = compute_salt_grids(events, partitions).withColumn(
            "period", exploded_periods
        )
        grids.append(new_grids.drop("first_period"), record=end_period)


def join_with_logins(
    errors: DataFrame, logins: DataFrame, grids: DataFrame, history: DataFrame
) -> DataFrame:
    """Join each error in a file stream to all logins with the same id in the preceding hour.

    Each row gets one salt for its own side and is replicated across the other side's salts, so
    every pair matches exactly once. ``history`` is a static DataFrame of the same events.
    """
    bucketed_history = history.withColumn("period", _period())

    def add_salted_keys(
        events: DataFrame, period: Column, own_side: str, other_side: str
    ) -> DataFrame:
        bucketed = events.withColumn("origin", row_origin_hash()).withColumn(
            "period", period
        )
        with_grid = lookup_join(
            bucketed,
            grids,
            "id",
            "period",
            spread_by=["origin"],
            census=bucketed_history,
        )
        own_salts, other_salts = (
            coalesce(f"{side}_salts", lit(1)) for side in (own_side, other_side)
        )
        salted = with_grid.withColumn(f"{own_side}_salt", pmod("origin", own_salts))
        exploded_salts = explode(sequence(lit(0), other_salts - 1))
        replicated = salted.withColumn(f"{other_side}_salt", exploded_salts)
        return with_watermark(replicated.select(*_SALTED_JOIN_KEYS, "event_time"))

    salted_errors = add_salted_keys(errors, _period(), "error", "login")
    salted_logins = add_salted_keys(
        logins, explode(array(_period(), _period() + 1)), "login", "error"
    )

    keys_match = [
        col(f"error.{name}") == col(f"login.{name}") for name in _SALTED_JOIN_KEYS
    ]
    error_time = col("error.event_time")
    login_time = col("login.event_time")
    in_range = login_time.between(error_time - lit(LOOKBACK), error_time)
    pairs = salted_errors.alias("error").join(
        salted_logins.alias("login"), [*keys_match, in_range]
    )
    return pairs.select(
        "error.id",
        _strip_watermark(error_time, "error_time"),
        _strip_watermark(login_time, "login_time"),
    )


def join_errors_to_logins(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: StreamSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Run a stream-stream join of each error to the same id's logins in the preceding hour."""
    name = "join_errors_to_logins"
    folder = get_job_folder(spark, name, output_dir)
    replay = build_on_time_replay(folder, data_dir)
    # List the files after staging the replay, so that the history includes every replayed event.
    history = filter_on_time_events(read_tables(spark, data_dir, TABLES))
    grids = AppendTable(folder / "grids", StructType.fromDDL(_SALT_GRID_SCHEMA))
    extend_salt_grids(grids, history, settings.partitions(spark))
    pairs = join_with_logins(*replay.streams(), grids.read(), history)
    stream = Stream(name, pairs, folder, "append", settings, replay, count_keys=False)
    return stream.drain_to_table()


def _period() -> Column:
    return time_bucket_index("event_time", LOOKBACK)


def _strip_watermark(event_time: Column, name: str) -> Column:
    """Alias an event-time column and clear its watermark metadata."""
    return event_time.alias(name, metadata={})
