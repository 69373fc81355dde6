"""Working directories for job tables and checkpoints."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from streamgauge.sources.files import Location

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> Location:
    """Return the session's checkpoint directory, which must be accessible from every node.

    If none is configured, fall back to a temporary directory in local mode only.
    """
    sc = spark.sparkContext
    path = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not path:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="streamgauge-"))
        path = sc.getCheckpointDir()
    return Location(spark, path)


def new_unique_folder(
    spark: SparkSession, name: str, output_dir: str | None = None
) -> Location:
    """Return a unique location under ``output_dir``, or under the shared directory by default."""
    parent = Location(spark, output_dir) if output_dir else get_shared_folder(spark)
    return parent / f"{name}-{uuid.uuid4().hex[:12]}"


def get_job_folder(
    spark: SparkSession, name: str, output_dir: str | None = None
) -> Location:
    """Return a job's persistent directory under ``output_dir``, from which later runs resume.

    Without ``output_dir``, the job gets a new directory and starts from scratch.
    """
    return (
        Location(spark, output_dir) / name
        if output_dir
        else new_unique_folder(spark, name)
    )


def materialize(rows: DataFrame) -> DataFrame:
    """Write the DataFrame to shared storage and read it back.

    This truncates the lineage in a way that survives executor loss, and gives the planner the
    actual data size instead of an estimate.
    """
    return _write_and_reload(rows, new_unique_folder(rows.sparkSession, "step"))


@contextmanager
def temporary_table(rows: DataFrame) -> Iterator[DataFrame]:
    """Like :func:`materialize`, but delete the files on exit. Use for steps run on every batch."""
    target = new_unique_folder(rows.sparkSession, "step")
    materialized_df = _write_and_reload(rows, target)
    try:
        yield materialized_df
    finally:
        target.remove()


def _write_and_reload(rows: DataFrame, target: Location) -> DataFrame:
    rows.write.parquet(target.path)
    return rows.sparkSession.read.schema(rows.schema).parquet(target.pattern)


@contextmanager
def reused(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame across actions and unpersist it on exit. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
