"""Stateless passthrough streams that forward every row unchanged."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from streamgauge.functions.clock import MINUTE, floor_timestamp
from streamgauge.operators.arrivals import event_totals, split_at_last_hour
from streamgauge.sources.schemas import BASE_TABLE
from streamgauge.sources.stored import AppendTable
from streamgauge.sources.tables import read_table, create_small_df, stream_table
from streamgauge.sources.workspace import new_unique_folder, get_job_folder
from streamgauge.streaming.runner import Stream, await_first_trigger, await_rows
from streamgauge.streaming.settings import TRIGGER_INTERVAL, StreamSettings
from streamgauge.streaming.sinks import NOOP_SINK


def stream_passthrough(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    discard: bool = False,
) -> DataFrame:
    """Copy the base table through a stateless stream with no trigger interval.

    Rerunning with the same ``output_dir`` copies only new files. With ``discard``, rows go to a
    no-op sink and the result is empty, which isolates the cost of reading.
    """
    name = "discarded_passthrough" if discard else "stream_passthrough"
    events_df = stream_table(spark, data_dir, BASE_TABLE)
    stream = Stream(name, events_df, get_job_folder(spark, name, output_dir))
    if not discard:
        return stream.drain_to_files()
    stream.drain(NOOP_SINK)
    return create_small_df(spark, [], events_df.schema)


def stream_passthrough_timed(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: timedelta = TRIGGER_INTERVAL,
) -> DataFrame:
    """Stream a table at a fixed trigger interval while a writer is still appending to it.

    The source is seeded with the base table's completed hours, and the latest hour is appended
    after the first trigger. Returns totals of the rows the sink received, per arrival minute.
    """
    name = "stream_passthrough_timed"
    folder = new_unique_folder(spark, name, output_dir)
    events_df = read_table(spark, data_dir, BASE_TABLE)
    completed_hours_df, latest_hour_df = split_at_last_hour(events_df)
    source_table = AppendTable(folder / "source", events_df.schema)
    source_table.append(completed_hours_df)

    settings = StreamSettings(trigger_interval=interval)
    stream = Stream(name, source_table.stream(), folder, settings=settings)
    output_table, sink = stream.result_table()
    with stream.running(sink) as query:
        await_first_trigger(query)
        source_table.append(latest_hour_df)
        await_rows(query, source_table.read().count(), patience=interval + MINUTE)

    arrival_minute = floor_timestamp("arrived_at", MINUTE).alias("arrival_minute")
    return output_table.read().groupBy(arrival_minute).agg(*event_totals())
