"""Fleet-wide reports on run health, performance by configuration and restart cost."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    bit_count,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    grouping_id,
    isnotnull,
    lit,
    struct,
    try_divide,
)

from streamgauge.functions.clock import MINUTE, micros_between
from streamgauge.functions.numbers import array_sum
from streamgauge.functions.progress import batch_end, state_rows
from streamgauge.jobs.health.state import is_growing
from streamgauge.operators.ordered import Ordering, Previous, RunningSum
from streamgauge.sources.stored import SnapshotTable
from streamgauge.sources.tables import read_table
from streamgauge.sources.telemetry import (
    BATCH_ORDER,
    deduplicate_reports,
    with_run_columns,
)
from streamgauge.sources.workspace import get_job_folder, materialize

FLAGS = ("state_growing", "mostly_idle", "overrunning", "dropping", "spilling")
SETTINGS = ("output_mode", "watermarked", "state_store")

_START_ORDER = Ordering(("query_id",), ("started_at", "run_id"), MINUTE)


def score_runs(runs: DataFrame, progress: DataFrame, tasks: DataFrame) -> DataFrame:
    """Return one row per run with five warning flags, which default to false if data is missing."""
    reports = deduplicate_reports(
        progress,
        "batch_duration_ms",
        state_rows=state_rows(),
        idle=col("num_input_rows") == 0,
        dropped=array_max("state_operators.num_rows_dropped_by_watermark") > 0,
    )
    reports_with_trigger = with_run_columns(
        reports, runs.select("run_id", "trigger_ms"), progress
    )
    batch_count = count("*")
    overrun_count = count_if(col("batch_duration_ms") > col("trigger_ms"))
    progress_flags = (
        BATCH_ORDER.scan(
            reports_with_trigger, previous_rows=Previous(col("state_rows"))
        )
        .groupBy("run_id")
        .agg(
            batch_count.alias("batches"),
            is_growing().alias("state_growing"),
            (count_if("idle") * 2 > batch_count).alias("mostly_idle"),
            (overrun_count * 10 > batch_count).alias("overrunning"),
            bool_or("dropped").alias("dropping"),
        )
    )
    runs_with_spill = tasks.filter(col("spill_bytes") > 0).select("run_id").distinct()
    return (
        runs.select("run_id", "query_name")
        .join(progress_flags, "run_id", "left")
        .join(runs_with_spill.withColumn("spilling", lit(True)), "run_id", "left")
        .fillna({"batches": 0, **dict.fromkeys(FLAGS, False)})
        .withColumn("problems", sum(col(flag).cast("int") for flag in FLAGS))
    )


def health_scorecard(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write one row per run that flags state growth, idling, overruns, dropped rows and spill."""
    tables = ("stream_runs", "stream_progress", "task_metrics")
    scores = score_runs(*(read_table(spark, data_dir, name) for name in tables))
    table = SnapshotTable(
        get_job_folder(spark, "health_scorecard", output_dir), scores.schema
    )
    table.replace(scores)
    return table.read()


def compare_settings(progress: DataFrame, runs: DataFrame) -> DataFrame:
    """Roll up batch duration and state size by output mode, watermark use and state store.

    ``depth`` is the number of settings a row is grouped by. It distinguishes a subtotal from a
    setting whose value is null.
    """
    measured_operators = F.filter(
        "state_operators",
        lambda op: op["memory_used_bytes"].isNotNull()
        & op["num_rows_total"].isNotNull(),
    )
    reports = deduplicate_reports(
        progress,
        "batch_duration_ms",
        state_rows=state_rows(),
        measured_bytes=array_sum(measured_operators["memory_used_bytes"]),
        measured_keys=array_sum(measured_operators["num_rows_total"]),
    )
    per_run = reports.groupBy("run_id").agg(
        count("*").alias("batches"),
        F.sum("batch_duration_ms").alias("busy_ms"),
        F.max("state_rows").alias("state_rows"),
        # Cast to double: gauges summed over the fleet's full history can overflow a bigint.
        F.sum(col("measured_bytes").cast("double")).alias("measured_bytes"),
        F.sum(col("measured_keys").cast("double")).alias("measured_keys"),
    )
    run_settings = runs.withColumn("watermarked", isnotnull("watermark_delay"))
    totals = (
        per_run.join(run_settings, "run_id")
        .rollup(*SETTINGS)
        .agg(
            (len(SETTINGS) - bit_count(grouping_id())).alias("depth"),
            count("*").alias("runs"),
            F.sum("batches").alias("batches"),
            (F.sum("busy_ms") / F.sum("batches")).alias("mean_duration_ms"),
            F.max("state_rows").alias("peak_state_rows"),
            try_divide(F.sum("measured_bytes"), F.sum("measured_keys")).alias(
                "bytes_per_key"
            ),
        )
    )
    return totals.select("depth", *totals.drop("depth").columns)


def settings_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare batch duration and state size across the runs' settings, with subtotals."""
    return compare_settings(
        read_table(spark, data_dir, "stream_progress"),
        read_table(spark, data_dir, "stream_runs"),
    )


def measure_restarts(runs: DataFrame, progress: DataFrame) -> DataFrame:
    """Return each query restart with its downtime and the number of batches both runs reported."""
    run_info = struct("run_id", "outcome", "started_at")
    numbered_runs = _START_ORDER.scan(
        runs.select("query_id", "run_id", "outcome", "started_at"),
        census=runs,
        number=RunningSum(lit(1)),
        before=Previous(run_info),
    )
    restarts = materialize(
        numbered_runs.filter(col("number") > 1).select(
            "run_id",
            "query_id",
            (col("number") - 1).cast("int").alias("restart_no"),
            col("before.run_id").alias("previous_run_id"),
            col("before.outcome").alias("previous_outcome"),
            col("before.started_at").alias("previous_start"),
        )
    )

    batches = deduplicate_reports(progress)
    next_runs = restarts.select("previous_run_id", "run_id").toDF(
        "run_id", "next_run_id"
    )
    previous_run_batches = with_run_columns(
        batches, next_runs, progress, "inner"
    ).select(col("next_run_id").alias("run_id"), "batch_id")
    replay_counts = (
        previous_run_batches.join(batches, ["run_id", "batch_id"])
        .groupBy("run_id")
        .count()
    )
    first_batch_starts = progress.groupBy("run_id").agg(F.min("ts").alias("up_from"))
    last_batch_ends = progress.groupBy(col("run_id").alias("previous_run_id")).agg(
        F.max(batch_end()).alias("last_end")
    )

    downtime_start = coalesce("last_end", "previous_start")
    return (
        restarts.join(last_batch_ends, "previous_run_id", "left")
        .join(first_batch_starts, "run_id", "left")
        .join(replay_counts, "run_id", "left")
        .select(
            *restarts.drop("previous_start").columns,
            downtime_start.alias("down_from"),
            micros_between(downtime_start, "up_from").alias("downtime_us"),
            coalesce("count", lit(0)).alias("redone_batches"),
        )
    )


def restart_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the downtime and number of replayed batches for each query restart."""
    return measure_restarts(
        read_table(spark, data_dir, "stream_runs"),
        read_table(spark, data_dir, "stream_progress"),
    )
