"""Batch duration prediction."""

from __future__ import annotations

import math

from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    exp,
    greatest,
    isnull,
    least,
    lit,
    log,
    when,
)

from streamgauge.functions.progress import state_rows
from streamgauge.jobs.models.features import (
    feature_vector,
    linear_score,
    log_size,
    build_run_features,
)
from streamgauge.operators.ordered import GroupTotal, RunningSum
from streamgauge.sources.tables import read_table
from streamgauge.sources.telemetry import (
    BATCH_ORDER,
    deduplicate_reports,
    with_run_columns,
)
from streamgauge.sources.workspace import materialize

HOLD_OUT_ONE_IN = 5
RIDGE_PENALTY = 1e-4
MAX_LOG_DURATION_MS = math.log(2**63)


def build_batch_examples(
    progress: DataFrame, runs: DataFrame, nodes: DataFrame
) -> DataFrame:
    """Join non-empty batches to run features and flag each run's latest 20% as ``held_out``."""
    non_empty = progress.filter(
        (col("num_input_rows") > 0) & (col("batch_duration_ms") > 0)
    )
    reports = deduplicate_reports(
        non_empty,
        "num_input_rows",
        actual_ms=col("batch_duration_ms"),
        state_rows=state_rows(),
    )
    numbered = BATCH_ORDER.scan(
        reports, number=RunningSum(lit(1)), total=GroupTotal(lit(1))
    )
    reverse_rank = col("total") - col("number") + 1
    with_split = numbered.select(
        *reports.columns,
        (reverse_rank * HOLD_OUT_ONE_IN <= col("total")).alias("held_out"),
    )
    return with_run_columns(
        with_split, materialize(build_run_features(runs, nodes)), progress
    )


def predict_durations(examples: DataFrame) -> DataFrame:
    """Fit on the training examples and predict durations for the ``held_out`` examples.

    A linear regression on log duration captures the effects of input size, state size and settings
    across all runs. The residual is mostly the cost of each run's own query logic, so its mean is
    added as a per-run offset, shrunk toward zero for runs with few examples.
    """
    examples = materialize(examples)
    features = _features()
    label = log("actual_ms")
    training = examples.filter(~col("held_out"))
    held_out = examples.filter("held_out")
    if training.isEmpty():
        return held_out.select(
            "run_id", "batch_id", "actual_ms", lit(1.0).alias("predicted_ms")
        )

    labelled = training.select(
        feature_vector(features).alias("features"), label.alias("label")
    )
    fitted = linear_score(
        LinearRegression(solver="normal", regParam=RIDGE_PENALTY).fit(labelled),
        features,
    )
    offsets = training.groupBy("run_id").agg(
        (F.sum(label - fitted) / (count("*") + 1)).alias("offset")
    )
    log_ms = fitted + coalesce("offset", lit(0.0))
    predicted_ms = exp(least(greatest(log_ms, lit(0.0)), lit(MAX_LOG_DURATION_MS)))
    return with_run_columns(held_out, offsets, held_out).select(
        "run_id", "batch_id", "actual_ms", predicted_ms.alias("predicted_ms")
    )


def batch_duration_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a batch duration model and predict the duration of each run's latest batches."""
    tables = ("stream_progress", "stream_runs", "cluster_nodes")
    examples = build_batch_examples(
        *(read_table(spark, data_dir, name) for name in tables)
    )
    return predict_durations(examples)


def _features() -> list[Column]:
    """Build features; squared and interaction terms model the shift from fixed to per-row cost."""
    log_rows = log_size("num_input_rows")
    log_state = log_size("state_rows")
    log_cores = log_size("cores")
    is_stateful = col("state_rows") > 0
    log_partitions = when(is_stateful, log_size("shuffle_partitions"))
    complete_mode = col("complete_mode")
    return [
        *(
            log_rows,
            log_rows * log_rows,
            log_state,
            log_state * log_state,
            log_rows * log_state,
        ),
        *(
            log_cores,
            log_cores * log_rows,
            isnull("cores"),
            log_partitions,
            log_partitions * log_rows,
        ),
        *(
            is_stateful,
            is_stateful & col("disk_backed"),
            complete_mode,
            when(complete_mode, log_state),
        ),
    ]
