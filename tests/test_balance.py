"""Data skew tests: a hot key or duplicated row making up a third of a table overloads no task."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import SparkSession

from streamgauge.jobs import Job, events, health, streams, telemetry
from streamgauge.operators.lookup import SPLITS_PER_PARTITION
from streamgauge.session import conf_overrides
from streamgauge.sources.schemas import ERROR_TABLES
from streamgauge.streaming.settings import StreamSettings
from tests.support.metrics import task_metrics
from tests.support.tables import add_rows, timestamp_at, make_event, make_report

ROWS = 6000
PARTITIONS = 16


def make_skewed_tables(copies: bool) -> dict[str, list[dict]]:
    """Build tables with every third row on hot key 0; ``copies`` makes those rows duplicates."""
    rng = random.Random(5)
    indices = [0 if copies and index % 3 == 0 else index for index in range(ROWS)]
    keyed_indices = [
        (rng.randrange(1, 500) if index % 3 else 0, index) for index in indices
    ]
    event_rows = [make_event(key, index / 20) for key, index in keyed_indices]
    metric_defaults = {"metric": "heap_used_bytes", "is_counter": False, "reading": 1.0}
    task_defaults = {"batch_id": 0, "stage_no": 0, "succeeded": True}
    return {
        ERROR_TABLES[0]: event_rows,
        ERROR_TABLES[1]: [],
        "login_events": event_rows,
        "accounts": [{"id": key} for key in range(500)],
        "stream_runs": [{"run_id": str(key), "cluster_id": key} for key in range(500)],
        "stream_progress": [
            make_report(
                str(key),
                index * 1000,
                index,
                ts=timestamp_at(seconds=index),
                batch_duration_ms=index,
            )
            for key, index in keyed_indices
        ],
        "task_metrics": [
            task_defaults | {"run_id": str(key), "task_id": index, "run_ms": index**2}
            for key, index in keyed_indices
        ],
        "node_metrics": [
            metric_defaults
            | {"node_id": key, "sampled_at": timestamp_at(seconds=index)}
            for key, index in keyed_indices
        ],
    }


@pytest.fixture(scope="module", params=["one key", "copies"])
def lopsided_data(request, tmp_path_factory) -> str:
    tables = make_skewed_tables(copies=request.param == "copies")
    return add_rows(tmp_path_factory.mktemp("lopsided"), **tables)


def max_shuffle_records_read(
    spark: SparkSession, job: Job, data_path: str, *job_args: object
) -> int:
    """Run the job and return the maximum number of shuffle records read by a single task."""
    large_table_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": str(PARTITIONS),
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with task_metrics(spark) as tasks, conf_overrides(spark, large_table_conf):
        job(spark, data_path, *job_args).write.format("noop").mode("append").save()
    return max(task.shuffleReadMetrics().recordsRead() for task in tasks)


@pytest.mark.parametrize(
    "job",
    [
        events.late_dropped_groups,
        streams.enrich_login_stream,
        telemetry.progress_minute_rollup,
        telemetry.state_growth_alerts,
        health.state_growth,
        health.resource_growth,
        health.cluster_batch_overlap,
        health.batch_duration_outliers,
        health.stage_skew_report,
        health.straggler_causes,
    ],
)
def test_no_task_reads_all_hot_key_rows(spark, lopsided_data, job):
    assert 0 < max_shuffle_records_read(spark, job, lopsided_data) < ROWS / 4


@pytest.mark.parametrize("cluster_id", [0, None])
def test_report_burst_on_hot_or_null_cluster_id_is_spread_across_tasks(
    spark, data_dir, cluster_id
):
    tables = make_skewed_tables(copies=False)
    tables["stream_runs"][0]["cluster_id"] = cluster_id
    for index, row in enumerate(tables["stream_progress"]):
        row["ts"] = timestamp_at(seconds=index / 25)
    nodes = [
        {"node_id": key, "cluster_id": key, "node_role": "driver"} for key in range(500)
    ]
    tables["node_metrics"] = [
        tables["node_metrics"][0] | {"node_id": key} for key in range(500)
    ]
    data_path = add_rows(data_dir, **tables, cluster_nodes=nodes)

    assert (
        0
        < max_shuffle_records_read(spark, health.batch_driver_memory, data_path)
        < ROWS / 4
    )


def test_stream_join_salts_key_that_becomes_hot_on_both_sides(spark, data_dir, folder):
    """All of the hot key's errors precede its logins to keep the join output small."""
    uniform_events = [make_event(id, 0) for id in range(1, 200)]
    hot_key_events = [
        [make_event(0, start + index / 1000) for index in range(1000)]
        for start in (180, 190)
    ]
    settings = StreamSettings("default", PARTITIONS)
    for errors, logins in [(uniform_events, uniform_events), hot_key_events]:
        data_path = add_rows(data_dir, error_events=errors, login_events=logins)
        joined_df = streams.join_errors_to_logins(
            spark, data_path, folder.path, settings
        )

    assert joined_df.count() == len(uniform_events)
    state_reader = spark.read.format("statestore").option("joinSide", "left")
    hot_key_state_df = state_reader.load(
        f"{folder.path}/join_errors_to_logins/checkpoint"
    ).filter("value.id = 0")
    partition_counts = [
        count for _, count in hot_key_state_df.groupBy("partition_id").count().collect()
    ]
    assert sum(partition_counts) <= 1000 * math.ceil(
        math.sqrt(SPLITS_PER_PARTITION * PARTITIONS)
    )
    assert max(partition_counts) < sum(partition_counts) / 4
