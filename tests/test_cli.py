"""Tests for the command-line interface."""

from __future__ import annotations

import json
import logging
import signal
import subprocess
import sys
from pathlib import Path
from unittest.mock import patch

import pytest

import streamgauge
from streamgauge.cli import main
from streamgauge.jobs import JOBS, health
from streamgauge.live import follower
from streamgauge.sources.tables import read_table
from tests.support.tables import add_rows, timestamp_at, make_event, collect_sorted


def test_list_prints_every_job_with_description(capsys):
    assert main(["list"]) == 0

    lines = [
        line.split()
        for line in capsys.readouterr().out.splitlines()
        if line.startswith(" ")
    ]
    assert [name for name, *_ in lines] == list(JOBS)
    assert all(len(words) > 5 for words in lines)


def test_run_applies_settings_and_saves_result(spark, data_dir, tmp_path, output_dir):
    data_path = add_rows(data_dir, input_table=[make_event(1, 0)] * 2)
    save_path = str(tmp_path / "saved")
    path_args = ["--data", data_path, "--output-dir", output_dir, "--save", save_path]

    assert (
        main(["run", "window_count_complete", *path_args, "--shuffle-partitions", "3"])
        == 0
    )

    assert collect_sorted(spark.read.parquet(save_path)) == [(timestamp_at(), 1, 2)]
    offsets = Path(output_dir, "window_count_complete/checkpoint/offsets/0").read_text()
    assert (
        json.loads(offsets.splitlines()[1])["conf"]["spark.sql.shuffle.partitions"]
        == "3"
    )


@pytest.mark.parametrize(
    ("arguments", "message"),
    [
        (["run", "nonsense"], "there is no job nonsense"),
        (
            ["run", "rate_report", "--state-store", "default"],
            "rate_report takes no settings",
        ),
        (["run", "rate_report"], "stream_progress.parquet"),
        (["follow", "plain", "--output-dir", "unused"], "table input_table is missing"),
        (
            ["follow", "plain", "--output-dir", "unused", "--window", "5"],
            "takes no window",
        ),
    ],
)
def test_invalid_usage_prints_error_message(
    spark, data_dir, capsys, arguments, message
):
    assert main([*arguments, "--data", str(data_dir)]) == 1
    assert message in capsys.readouterr().err


def test_follow_stops_gracefully_on_sigint(spark, data_dir, output_dir):
    data_path = add_rows(
        data_dir, error_events=[make_event(1, 0)], late_error_events=[]
    )

    def raise_sigint(record: logging.LogRecord) -> bool:
        signal.raise_signal(signal.SIGINT)
        return True

    command = [
        "follow",
        "union_append",
        "--data",
        data_path,
        "--output-dir",
        output_dir,
    ]
    extra_args = (
        "--output-mode update --window 300 --watermark-delay 120 --cluster-id 0".split()
    )
    with patch.object(follower.log, "filters", [raise_sigint]):
        assert main(command) == main([*command, *extra_args]) == 0

    runs_df = read_table(spark, output_dir, "stream_runs")
    assert collect_sorted(
        runs_df.select("outcome", "output_mode", "watermark_delay", "cluster_id")
    ) == [
        ("stopped", "append", "10 minutes", None),
        ("stopped", "update", "2 minutes", 0),
    ]
    updates_df = spark.read.parquet(
        f"{output_dir}/union_append_update_300s_120s/result"
    )
    assert collect_sorted(updates_df.drop("commit")) == [
        (timestamp_at(), timestamp_at(minutes=5), 1, 1)
    ]
    assert not spark.streams.active


def test_tasks_imported_from_real_event_log_feed_task_reports(
    spark, data_dir, tmp_path, output_dir
):
    data_path = add_rows(
        data_dir, input_table=[make_event(1, 0), make_event(1, 0), make_event(1, 0)]
    )
    log_dir = tmp_path / "logs"
    log_dir.mkdir()
    run_args = [
        "run",
        "window_count_complete",
        "--data",
        data_path,
        "--shuffle-partitions",
        "5",
    ]
    event_log_args = [
        "--conf",
        "spark.eventLog.enabled=true",
        "--conf",
        f"spark.eventLog.dir={log_dir}",
    ]
    subprocess.run(
        [
            sys.executable,
            "-m",
            "streamgauge",
            *run_args,
            "--master",
            "local[2]",
            *event_log_args,
        ],
        cwd=Path(streamgauge.__file__).parent.parent,
        check=True,
        timeout=150,
    )

    for _ in range(2):
        assert main(["import-tasks", str(log_dir), "--data", output_dir]) == 0

    stages_df = health.stage_skew_report(spark, output_dir)
    assert collect_sorted(
        stages_df.select("batch_id", "stage_no", "tasks", "empty_tasks", "max_records")
    ) == [
        (0, 0, 1, 0, 3),
        (0, 1, 5, 4, 1),
    ]
