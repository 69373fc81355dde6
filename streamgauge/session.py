"""SparkSession creation and temporary configuration overrides."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.scheduler.mode": "FAIR",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Capturing the Python call site costs several JVM calls per expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library defaults. Jobs also run on any other session."""
    builder = SparkSession.builder.appName("streamgauge")
    if master:
        builder = builder.master(master)
    return builder.config(map={**SESSION_DEFAULTS, **(conf or {})}).getOrCreate()


@contextmanager
def conf_overrides(spark: SparkSession, overrides: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override SQL settings, restoring the previous values even on failure."""
    previous_conf = {key: spark.conf.get(key, None) for key in overrides}
    try:
        for key, value in overrides.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def job_properties(
    spark: SparkSession, properties: Mapping[str, str]
) -> Iterator[None]:
    """Attach scheduler properties to the jobs and streams this thread starts inside the block."""
    sc = spark.sparkContext
    previous_properties = {key: sc.getLocalProperty(key) for key in properties}
    try:
        for key, value in properties.items():
            sc.setLocalProperty(key, value)
        yield
    finally:
        for key, value in previous_properties.items():
            sc.setLocalProperty(key, value)


def job_group(spark: SparkSession, label: str) -> AbstractContextManager[None]:
    """Run the block's jobs in a named job group to distinguish writers from readers in logs."""
    return job_properties(
        spark, {"spark.jobGroup.id": label, "spark.job.description": label}
    )


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run a few independent Spark actions concurrently and return the results in input order."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]
