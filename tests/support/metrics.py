"""Helpers for collecting task metrics from the Spark session's status store."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


@contextmanager
def task_metrics(spark: SparkSession) -> Iterator[list]:
    """Yield a list that is populated on exit with the metrics of every task run in the block."""
    job_tag, collected_metrics = uuid.uuid4().hex, []
    spark.sparkContext.addJobTag(job_tag)
    try:
        yield collected_metrics
    finally:
        spark.sparkContext.removeJobTag(job_tag)

    jvm_context = spark.sparkContext._jsc.sc()
    tracker = spark.sparkContext.statusTracker()
    jvm_context.listenerBus().waitUntilEmpty()
    job_ids = jvm_context.statusTracker().getJobIdsForTag(job_tag)
    for stage_id in {
        stage_id
        for job_id in job_ids
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }:
        tasks = jvm_context.statusStore().taskList(stage_id, 0, 1000)
        optional_metrics = (
            tasks.apply(index).taskMetrics() for index in range(tasks.size())
        )
        collected_metrics += [
            option.get() for option in optional_metrics if option.isDefined()
        ]
