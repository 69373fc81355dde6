"""Feature engineering helpers shared by the models."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, greatest, isnotnull, lit, log1p

from streamgauge.sources.telemetry import with_cluster_size


def log_size(value: Column | str) -> Column:
    """Return ln(1 + value), treating null or negative values as 0."""
    return log1p(greatest(value, lit(0)))


def feature_vector(features: Iterable[Column]) -> Column:
    """Assemble numeric and boolean columns into an MLlib vector, replacing nulls with 0."""
    return array_to_vector(array(*map(_double_or_zero, features)))


def linear_score(
    model: LinearRegressionModel | LogisticRegressionModel, features: Iterable[Column]
) -> Column:
    """Return the linear predictor as a column expression, so tasks don't need the model object."""
    terms = zip(model.coefficients.toArray().tolist(), features, strict=True)
    return sum(
        (weight * _double_or_zero(feature) for weight, feature in terms),
        lit(model.intercept),
    )


def build_run_features(runs: DataFrame, nodes: DataFrame) -> DataFrame:
    """Build the features available when a run starts: its settings and cluster size."""
    settings = runs.select(
        "run_id",
        "cluster_id",
        "trigger_ms",
        "shuffle_partitions",
        (col("output_mode") == "complete").alias("complete_mode"),
        (col("output_mode") == "update").alias("update_mode"),
        isnotnull("watermark_delay").alias("watermarked"),
        (col("state_store") == "rocksdb").alias("disk_backed"),
    )
    return with_cluster_size(settings, nodes, runs)


def _double_or_zero(feature: Column) -> Column:
    return coalesce(feature.cast("double"), lit(0.0))
