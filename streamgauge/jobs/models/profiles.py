"""Clustering of runs into workload profiles."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, avg, col, count, count_if, lit, stddev_pop

from streamgauge.jobs.models.features import feature_vector, log_size
from streamgauge.sources.tables import read_table
from streamgauge.sources.telemetry import deduplicate_reports
from streamgauge.sources.workspace import materialize

NUM_PROFILES = 5
FEATURE_COLUMNS = ("log_rows", "log_duration", "log_state", "idle_share")
SEEDS = (1, 2, 3)


def build_workload_features(progress: DataFrame) -> DataFrame:
    """Compute each run's idle share and log-scaled mean input, mean duration and peak state size."""
    reports = deduplicate_reports(
        progress,
        "num_input_rows",
        "batch_duration_ms",
        largest_state=array_max("state_operators.num_rows_total"),
    )
    return reports.groupBy("run_id").agg(
        log_size(avg("num_input_rows")).alias("log_rows"),
        log_size(avg("batch_duration_ms")).alias("log_duration"),
        log_size(F.max("largest_state")).alias("log_state"),
        (count_if(col("num_input_rows") == 0) / count("*")).alias("idle_share"),
    )


def assign_profiles(
    workloads: DataFrame, num_profiles: int = NUM_PROFILES
) -> DataFrame:
    """Assign each run a ``profile`` using k-means on features scaled to unit standard deviation.

    Profiles are numbered in ascending order of input volume. A poor initialization can leave a
    cluster empty, in which case the next seed is tried.
    """
    workloads = materialize(workloads.sortWithinPartitions("run_id"))
    stddevs = workloads.agg(*map(stddev_pop, FEATURE_COLUMNS)).first()
    scaled = [
        col(name) / stddev for name, stddev in zip(FEATURE_COLUMNS, stddevs) if stddev
    ]
    if not scaled:
        return workloads.withColumn("profile", lit(0))

    points = workloads.withColumn("features", feature_vector(scaled))
    for seed in SEEDS:
        model = KMeans(k=num_profiles, seed=seed, maxIter=100, tol=0.005).fit(points)
        if sum(map(bool, model.summary.clusterSizes)) == num_profiles:
            break
    centroids = [tuple(centroid) for centroid in model.clusterCenters()]
    profile_ids = lit([sorted(centroids).index(centroid) for centroid in centroids])
    return model.transform(points).select(
        *workloads.columns, profile_ids[col("prediction")].alias("profile")
    )


def run_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster runs into five workload profiles to guide the choice of settings and node types."""
    return assign_profiles(
        build_workload_features(read_table(spark, data_dir, "stream_progress"))
    )
