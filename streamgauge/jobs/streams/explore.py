"""Compare how output mode, window duration and watermark delay affect a windowed count."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from streamgauge.functions.clock import HOUR, MINUTE
from streamgauge.jobs.streams.standard import STANDARD_STREAMS, WindowedCountConfig
from streamgauge.jobs.streams.watermarked import replay_events
from streamgauge.sources.schemas import ERROR_TABLES
from streamgauge.sources.stored import AppendTable
from streamgauge.sources.tables import union_all
from streamgauge.sources.workspace import new_unique_folder
from streamgauge.streaming.settings import DEFAULT_SETTINGS, StreamSettings
from streamgauge.streaming.sinks import append_sink

COMPARISON_CONFIGS = (
    WindowedCountConfig("complete", HOUR, 10 * MINUTE),
    WindowedCountConfig("append", 5 * MINUTE, HOUR),
    WindowedCountConfig("update", 15 * MINUTE, MINUTE),
)


def summarize_emissions(emitted_df: DataFrame) -> DataFrame:
    """Return the number of groups, sum of final counts and number of emitted rows per window."""
    return (
        emitted_df.groupBy("window_start", "id")
        .agg(F.max("count").alias("rows"), count("*").alias("emissions"))
        .groupBy("window_start")
        .agg(
            count("*").alias("group_count"),
            F.sum("rows").alias("counted_rows"),
            F.sum("emissions").alias("emitted_rows"),
        )
    )


def explore_stream_settings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: StreamSettings = DEFAULT_SETTINGS,
    choices: Sequence[WindowedCountConfig] = COMPARISON_CONFIGS,
) -> DataFrame:
    """Compare the windowed error count across output modes, windows and watermark delays.

    Each config in ``choices`` runs as a separate stream over the same micro-batches, one per
    arrival hour. Complete mode drops no rows but re-emits the full result, append mode emits each
    group once after the watermark passes, and update mode emits a group whenever it changes.
    Windows and delays are reported in whole minutes.
    """
    name = "explore_stream_settings"
    folder = new_unique_folder(spark, name, output_dir)
    replay = replay_events(folder, data_dir, ERROR_TABLES)

    def run_with_config(index: int, config: WindowedCountConfig) -> DataFrame:
        replay.rewind()
        definition = (
            STANDARD_STREAMS["union_append"].named(f"{name}_{index}").counting(config)
        )
        stream = definition.over(replay.stream, folder / definition.name, settings)
        output_table = AppendTable(stream.result, stream.rows.schema)
        replace(stream, replay=replay, count_keys=False).drain(
            append_sink(output_table)
        )
        return summarize_emissions(output_table.read()).select(
            lit(definition.output_mode).alias("output_mode"),
            lit(definition.window // MINUTE).alias("window_minutes"),
            lit(definition.watermark_delay // MINUTE).alias("delay_minutes"),
            "*",
        )

    return union_all(
        run_with_config(*indexed_config) for indexed_config in enumerate(choices)
    )
