"""Run the standard streams and report the input, output and state size of each."""

from __future__ import annotations

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from streamgauge.functions.clock import MINUTE
from streamgauge.functions.numbers import sum_or_zero
from streamgauge.jobs.streams.standard import STANDARD_STREAMS, StreamDefinition
from streamgauge.jobs.streams.watermarked import replay_events
from streamgauge.sources.files import Location
from streamgauge.sources.schemas import BASE_TABLE, ERROR_TABLES
from streamgauge.sources.tables import (
    read_tables,
    validate_tables,
    stream_table,
    union_all,
)
from streamgauge.sources.workspace import new_unique_folder
from streamgauge.streaming.runner import Stream, await_first_trigger, await_rows
from streamgauge.streaming.settings import (
    STATE_STORE_KEY,
    TWO_NODE_SETTINGS,
    StreamSettings,
)
from streamgauge.streaming.totals import full_progress_metrics, compute_run_totals


def run_stream_suite(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: StreamSettings = TWO_NODE_SETTINGS,
) -> DataFrame:
    """Validate the tables, run the five streams in turn, and report input, output and state sizes.

    The comparison shows the cost of each output mode: complete mode keeps every group in state,
    while append mode keeps only open windows. The session's state store provider and the settings
    actually used are recorded in ``settings.json``; the session configuration is left unchanged.
    """
    validate_tables(spark, data_dir, [BASE_TABLE, *ERROR_TABLES])
    folder = new_unique_folder(spark, "run_stream_suite", output_dir)
    (folder / "settings.json").write_json(
        {
            "session_state_store": spark.conf.get(STATE_STORE_KEY),
            "used": settings.sql_conf(spark),
        }
    )
    with full_progress_metrics(spark):
        return union_all(
            _run_stream(definition, data_dir, folder / name, settings)
            for name, definition in STANDARD_STREAMS.items()
        )


def _prepare_stream(
    definition: StreamDefinition,
    data_dir: str,
    folder: Location,
    settings: StreamSettings,
) -> Stream:
    """Build a stream over ``data_dir``, using a replay if batching affects which rows are late."""
    is_append_mode = definition.output_mode == "append"
    if is_append_mode and definition.watermark_delay:
        replay = replay_events(folder, data_dir, definition.tables)
        return replace(definition.over(replay.stream, folder, settings), replay=replay)
    source = partial(stream_table, folder.spark, data_dir, paced=is_append_mode)
    return definition.over(source, folder, settings)


def _run_stream(
    definition: StreamDefinition,
    data_dir: str,
    folder: Location,
    settings: StreamSettings,
) -> DataFrame:
    stream = _prepare_stream(definition, data_dir, folder, settings)
    output_table, sink = stream.result_table()
    if definition.trigger_interval:
        with stream.running(sink) as query:
            await_first_trigger(query)
            expected_rows = read_tables(
                folder.spark, data_dir, definition.tables
            ).count()
            await_rows(
                query, expected_rows, patience=stream.settings.trigger_interval + MINUTE
            )
    else:
        query = stream.drain(sink)
    stream.settings.confirm(folder.spark, query)

    totals = compute_run_totals(query)
    result_df = output_table.read()
    counted_rows = sum_or_zero("count") if definition.aggregate else count("*")
    return result_df.agg(
        lit(stream.name).alias("stream_name"),
        lit(totals.input_rows).cast("bigint").alias("input_rows"),
        count("*").alias("result_rows"),
        counted_rows.alias("counted_rows"),
        lit(totals.state_keys).cast("bigint").alias("state_keys"),
    )
