"""Early prediction of out-of-memory (OOM) failures in streaming runs."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    exp,
    isnotnull,
    isnull,
    lit,
    log,
    nullif,
    regr_slope,
    substring,
    when,
)

from streamgauge.functions.progress import state_rows, sum_state_metric
from streamgauge.jobs.models.features import (
    feature_vector,
    linear_score,
    log_size,
    build_run_features,
)
from streamgauge.operators.ranks import top_n_per_group
from streamgauge.sources.tables import read_table
from streamgauge.sources.telemetry import deduplicate_reports
from streamgauge.sources.workspace import materialize

EARLY_BATCHES = 5
RIDGE_PENALTY = 0.01

# Query ids are random hex, so these leading digits hold out a quarter of the queries and keep
# all restarts of a query in the same split.
HELD_OUT_DIGITS = ("0", "1", "2", "3")


def build_run_examples(
    runs: DataFrame, progress: DataFrame, nodes: DataFrame
) -> DataFrame:
    """Join run features and early batch metrics with the ``ran_out`` label and ``held_out`` flag."""
    reports = deduplicate_reports(
        progress,
        "num_input_rows",
        keys=state_rows(),
        bytes=sum_state_metric("memory_used_bytes"),
        removed=sum_state_metric("num_rows_removed"),
    )
    early_metrics = (
        top_n_per_group(reports, ["run_id"], ["batch_id"], EARLY_BATCHES)
        .groupBy("run_id")
        .agg(
            avg("num_input_rows").alias("input_rows"),
            F.max("keys").alias("keys"),
            F.max("bytes").alias("bytes"),
            regr_slope("bytes", "batch_id").alias("bytes_per_batch"),
            F.sum("removed").alias("removed"),
        )
    )
    is_held_out = isnull("outcome") | substring("query_id", 1, 1).isin(*HELD_OUT_DIGITS)
    labels = runs.select(
        "run_id",
        (col("outcome") == "out_of_memory").alias("ran_out"),
        is_held_out.alias("held_out"),
    )
    return labels.join(build_run_features(runs, nodes), "run_id").join(
        early_metrics, "run_id", "left"
    )


def score_risk(examples: DataFrame) -> DataFrame:
    """Fit a logistic regression on the training runs and score the ``held_out`` runs.

    If the training set lacks either class, all runs get the same Laplace-smoothed base rate.
    """
    examples = materialize(examples)
    features = _features()
    training = examples.filter(~col("held_out"))
    held_out = examples.filter("held_out")
    num_runs, num_failures = training.agg(count("*"), count_if("ran_out")).first()
    if 0 < num_failures < num_runs:
        labelled = training.select(
            feature_vector(features).alias("features"),
            col("ran_out").cast("int").alias("label"),
        )
        model = LogisticRegression(regParam=RIDGE_PENALTY, tol=1e-4).fit(labelled)
        risk = 1 / (1 + exp(-linear_score(model, features)))
    else:
        risk = lit((num_failures + 1) / (num_runs + 2))
    return held_out.select("run_id", "ran_out", risk.alias("risk"))


def memory_failure_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score OOM risk for active runs and, for validation, a quarter of the finished runs."""
    tables = ("stream_runs", "stream_progress", "cluster_nodes")
    return score_risk(
        build_run_examples(*(read_table(spark, data_dir, name) for name in tables))
    )


def _features() -> list[Column]:
    is_stateful = isnotnull("keys")
    has_unbounded_state = is_stateful & (col("complete_mode") | ~col("watermarked"))
    log_memory_gib = log(nullif(col("memory_bytes"), lit(0)) / 2**30)
    log_growth = log_size("bytes_per_batch")
    return [
        *map(col, ("complete_mode", "update_mode", "watermarked", "disk_backed")),
        *map(
            log_size,
            ("trigger_ms", "shuffle_partitions", "input_rows", "bytes", "removed"),
        ),
        *(
            is_stateful,
            has_unbounded_state,
            log_growth,
            when(has_unbounded_state, log_growth),
        ),
        *(log_memory_gib, log_memory_gib.isNull()),
    ]
