"""Tests for model quality on held-out data and for label leakage."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, isnull, lit, log, substring, when

from streamgauge.jobs import models
from streamgauge.jobs.models.duration import build_batch_examples, predict_durations
from streamgauge.jobs.models.memory_risk import (
    HELD_OUT_DIGITS,
    build_run_examples,
    score_risk,
)
from streamgauge.jobs.models.profiles import FEATURE_COLUMNS
from streamgauge.sources.tables import read_table
from tests.support.tables import (
    add_rows,
    timestamp_at,
    records,
    make_report,
    collect_sorted,
)


@pytest.fixture(scope="module")
def telemetry(spark, sample_data):
    table_names = ("stream_progress", "stream_runs", "cluster_nodes")
    return [read_table(spark, sample_data, name) for name in table_names]


@pytest.fixture(scope="module")
def durations(spark, sample_data):
    return models.batch_duration_model(spark, sample_data)


@pytest.fixture(scope="module")
def risks(spark, sample_data):
    return collect_sorted(models.memory_failure_risk(spark, sample_data))


def test_duration_model_halves_median_baseline_error(telemetry, durations):
    train_df = build_batch_examples(*telemetry).filter(~col("held_out"))
    (median,) = train_df.agg(F.median("actual_ms")).first()

    def mean_abs_log_error(prediction):
        return avg(F.abs(log(prediction / col("actual_ms"))))

    model_error, baseline_error = durations.agg(
        mean_abs_log_error(col("predicted_ms")), mean_abs_log_error(lit(median))
    ).first()
    assert durations.count() >= 200
    assert model_error <= baseline_error / 2


def test_predictions_do_not_depend_on_held_out_durations(telemetry, durations):
    progress_df, runs_df, nodes_df = telemetry
    scaled_duration = col("batch_duration_ms") * when(isnull("actual_ms"), 1).otherwise(
        50
    )
    perturbed_df = progress_df.join(
        durations, ["run_id", "batch_id"], "left"
    ).withColumn("batch_duration_ms", scaled_duration)

    predictions_df = predict_durations(
        build_batch_examples(perturbed_df, runs_df, nodes_df)
    )
    assert collect_sorted(predictions_df) == [
        (run_id, batch_id, 50 * actual, pytest.approx(predicted))
        for run_id, batch_id, actual, predicted in collect_sorted(durations)
    ]


def test_out_of_memory_runs_have_higher_risk_scores(risks):
    positive_scores = [risk for _, is_oom, risk in risks if is_oom]
    negative_scores = [risk for _, is_oom, risk in risks if is_oom is False]
    pairwise_concordance = [
        (pos > neg) + (pos == neg) / 2
        for pos in positive_scores
        for neg in negative_scores
    ]

    assert all(0 <= risk <= 1 for _, _, risk in risks)
    assert sum(pairwise_concordance) / len(pairwise_concordance) >= 0.7


def test_risk_scores_do_not_depend_on_held_out_outcomes(telemetry, risks):
    progress_df, runs_df, nodes_df = telemetry
    is_held_out = substring("query_id", 1, 1).isin(*HELD_OUT_DIGITS)
    masked_runs_df = runs_df.withColumn("outcome", when(~is_held_out, col("outcome")))

    scores_df = score_risk(build_run_examples(masked_runs_df, progress_df, nodes_df))
    assert collect_sorted(scores_df) == [
        (run_id, None, pytest.approx(risk)) for run_id, _, risk in risks
    ]


def test_profiles_form_five_compact_clusters(spark, sample_data):
    rows = records(models.run_profile_clusters(spark, sample_data))
    points = np.array([[row[feature] for feature in FEATURE_COLUMNS] for row in rows])
    points /= points.std(axis=0)
    labels = np.array([row["profile"] for row in rows])
    assert set(labels) == set(range(5))

    centroids = np.array([points[labels == label].mean(axis=0) for label in range(5)])
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == labels).mean() >= 0.95
    within_cluster_sse = ((points - centroids[labels]) ** 2).sum()
    assert within_cluster_sse <= 0.6 * ((points - points.mean(axis=0)) ** 2).sum()


def test_models_handle_minimal_training_data(spark, data_dir):
    data_path = add_rows(
        data_dir,
        stream_progress=[
            make_report("unlisted", batch_id) for batch_id in [0, 1, 2, 3, 4, 4]
        ],
        stream_runs=[
            {
                "run_id": "mute",
                "query_id": "q",
                "started_at": timestamp_at(),
                "output_mode": "x",
            }
        ],
        cluster_nodes=[],
    )

    ((*batch_fields, predicted),) = collect_sorted(
        models.batch_duration_model(spark, data_path)
    )
    assert batch_fields == ["unlisted", 4, 100] and predicted == pytest.approx(100)
    assert collect_sorted(models.memory_failure_risk(spark, data_path)) == [
        ("mute", None, 0.5)
    ]
    assert collect_sorted(models.run_profile_clusters(spark, data_path)) == [
        (
            "unlisted",
            pytest.approx(math.log(11)),
            pytest.approx(math.log(101)),
            0.0,
            0.0,
            0,
        )
    ]
