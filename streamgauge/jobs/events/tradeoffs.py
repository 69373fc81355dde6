"""Compare watermark delays, output modes and trigger intervals using historical events."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    count,
    explode,
    greatest,
    inline,
    isnotnull,
    lit,
    pmod,
    struct,
    timestamp_micros,
    try_divide,
    unix_micros,
    when,
)

from streamgauge.functions.clock import (
    DAY,
    MINUTE,
    SECOND,
    floor_timestamp,
    to_micros,
    shift_timestamp,
    time_bucket_index,
)
from streamgauge.functions.numbers import sum_or_zero
from streamgauge.operators.ordered import Ordering, RunningMax, RunningSum
from streamgauge.operators.windows import WATERMARK_DELAY, with_window_start, window_end
from streamgauge.sources.schemas import ERROR_TABLES, EVENT_TABLES
from streamgauge.sources.tables import read_tables, union_all
from streamgauge.sources.workspace import materialize

DELAY_MINUTES = (1, 5, 10, 60, 720, 1500)
INTERVAL_SECONDS = (1, 5, 30, 60, 300)

_BY_ARRIVAL = Ordering((), ("arrival_us",), to_micros(5 * SECOND))
_BY_MINUTE = Ordering((), ("arrival_minute",), 30 * DAY)
_BY_LEVEL_DESC = Ordering((), ("negated_level",), to_micros(30 * DAY))


def compare_watermark_delays(
    events: DataFrame, delays: Sequence[int] = DELAY_MINUTES
) -> DataFrame:
    """Count late rows, affected groups and open groups for each watermark delay in minutes.

    A row is late if an earlier insert had already advanced the watermark past its window. This
    assumes the worst case, in which every insert is a separate micro-batch.
    """
    windowed_events = with_window_start(events).withColumn(
        "arrival_us", unix_micros("arrived_at")
    )
    insert_stats = windowed_events.groupBy("start", "arrival_us").agg(
        count("*").alias("rows"), F.max("event_time").alias("newest")
    )
    # The watermark is monotonic, so a group has a late row if and only if its last row is late.
    group_counts = (
        windowed_events.groupBy("start", "id")
        .agg(F.max("arrival_us").alias("arrival_us"))
        .groupBy("start", "arrival_us")
        .agg(count("*").alias("groups"))
    )
    arrival_stats = materialize(union_all([insert_stats, group_counts]))
    timeline = _BY_ARRIVAL.scan(
        arrival_stats, front=RunningMax(col("newest"), strictly_before=True)
    ).withColumn("last_front", arrival_stats.agg(F.max("newest")).scalar())

    def summarize_delay(minutes: int) -> Column:
        closes_at = shift_timestamp(window_end("start"), minutes * MINUTE)
        is_late = closes_at <= col("front")
        is_open = closes_at > col("last_front")
        late_rows = sum_or_zero(when(is_late, col("rows")))
        return struct(
            lit(minutes).alias("delay_minutes"),
            late_rows.alias("late_rows"),
            try_divide(late_rows, F.sum("rows")).alias("late_share"),
            sum_or_zero(when(is_late, col("groups"))).alias("groups_hit"),
            sum_or_zero(when(is_open, col("groups"))).alias("open_groups"),
        )

    delay_summaries = array(*map(summarize_delay, delays)).alias("outcomes")
    return timeline.agg(delay_summaries).select(inline("outcomes"))


def watermark_delay_tradeoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare late error events with open groups for delays from one minute to over a day."""
    return compare_watermark_delays(read_tables(spark, data_dir, ERROR_TABLES))


def measure_state_size(events: DataFrame) -> DataFrame:
    """Count a windowed aggregation's state keys per arrival minute in complete and append modes.

    A key is added in the minute it is first seen. In append mode it is evicted when the watermark
    passes its window, so both sizes are running sums of additions minus any evictions.
    """
    windowed_events = with_window_start(events).withColumn(
        "arrival_minute", floor_timestamp("arrived_at", MINUTE)
    )
    first_seen = windowed_events.groupBy("start", "id").agg(
        F.min("arrival_minute").alias("arrival_minute")
    )
    candidate_watermark = shift_timestamp(F.max("event_time"), -WATERMARK_DELAY).alias(
        "reach"
    )
    # Materialize both aggregates: they are reused and scale with time range, not event count.
    arrival_stats = materialize(
        union_all(
            [
                first_seen.groupBy("start", "arrival_minute").agg(
                    count("*").alias("entered")
                ),
                windowed_events.groupBy("arrival_minute").agg(candidate_watermark),
            ]
        )
    )

    state_changes = (
        union_all([arrival_stats, _count_evictions(arrival_stats)])
        .groupBy("arrival_minute")
        .agg(
            sum_or_zero("entered").alias("new_keys"),
            sum_or_zero("left").alias("left"),
            F.max("reach").alias("reach"),
        )
    )
    return _BY_MINUTE.scan(
        state_changes,
        complete_keys=RunningSum(col("new_keys")),
        append_keys=RunningSum(col("new_keys") - col("left")),
        watermark=RunningMax(col("reach")),
    ).drop("left", "reach")


def _count_evictions(arrival_stats: DataFrame) -> DataFrame:
    """Return append-mode state eviction counts (``left``) with the minute they occur in.

    Window ends and per-minute watermarks are sorted together in descending order. The running
    minimum of the watermarks' arrival minutes gives the minute in which each window closes.
    """
    sort_time = coalesce("reach", window_end("start"))
    negated_minute = when(isnotnull("reach"), -unix_micros("arrival_minute"))
    with_closing_minute = _BY_LEVEL_DESC.scan(
        arrival_stats.withColumn("negated_level", -unix_micros(sort_time)),
        negated_closing=RunningMax(negated_minute),
    )
    closing_minute = timestamp_micros(-col("negated_closing"))
    return with_closing_minute.dropna(subset=["entered", "negated_closing"]).select(
        greatest("arrival_minute", closing_minute).alias("arrival_minute"),
        col("entered").alias("left"),
    )


def state_size_by_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report error count state size over time: unbounded in complete mode, bounded in append."""
    return measure_state_size(read_tables(spark, data_dir, ERROR_TABLES))


def compare_trigger_intervals(
    events: DataFrame, intervals: Sequence[int] = INTERVAL_SECONDS
) -> DataFrame:
    """Compute idle triggers, max batch size and mean wait per table and interval in seconds."""
    us_to_next_second = to_micros(SECOND) - pmod(
        unix_micros("arrived_at"), lit(to_micros(SECOND))
    )
    per_second = events.groupBy(
        "table_name", time_bucket_index("arrived_at", SECOND).alias("second")
    ).agg(
        count("*").alias("rows"),
        (F.sum(us_to_next_second) / to_micros(SECOND)).alias("wait_s"),
    )

    interval = col("interval_s")
    offset_s = pmod("second", interval)
    per_trigger = (
        per_second.withColumn("interval_s", explode(lit(list(intervals))))
        .groupBy("table_name", interval, (col("second") - offset_s).alias("slot"))
        .agg(
            F.sum("rows").alias("rows"),
            F.sum(col("wait_s") + col("rows") * (interval - 1 - offset_s)).alias(
                "wait_s"
            ),
        )
    )

    trigger_count = call_function("div", F.max("slot") - F.min("slot"), interval) + 1
    idle_count = trigger_count - count("*")
    return per_trigger.groupBy("table_name", interval).agg(
        trigger_count.alias("triggers"),
        idle_count.alias("idle_triggers"),
        (idle_count / trigger_count).alias("idle_share"),
        F.max("rows").alias("max_rows"),
        (F.sum("wait_s") / F.sum("rows")).alias("mean_wait_s"),
    )


def trigger_interval_tradeoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare idle triggers with latency for intervals from one second to five minutes."""
    return compare_trigger_intervals(read_tables(spark, data_dir, EVENT_TABLES))
