"""Tests for parsing raw listener lines. All are synthetic and many are deliberately malformed."""

from __future__ import annotations

import json

from streamgauge.jobs import telemetry
from streamgauge.jobs.telemetry.lines import (
    extract_progress_reports,
    upsert_reports,
    parse_lines,
)
from tests.support.tables import (
    add_rows,
    timestamp_at,
    create_df,
    records,
    make_report,
    collect_sorted,
)

MINIMAL_PROGRESS_PAYLOAD = {
    "event": "progress",
    "id": "query",
    "runId": "run",
    "batchId": 4,
    "timestamp": "2024-11-03T02:00:01.500Z",
    "batchDuration": 70,
    "numInputRows": 9,
}


def payload(**overrides: object) -> str:
    return json.dumps(MINIMAL_PROGRESS_PAYLOAD | overrides)


def make_listener_lines(*payloads: str | None) -> list[dict]:
    return [
        {"line_id": line_id, "received_at": timestamp_at(), "payload": raw_payload}
        for line_id, raw_payload in enumerate(payloads)
    ]


def test_classifies_valid_and_malformed_payloads(spark):
    expected_verdicts = {
        payload(): "accepted",
        f"\n {payload(unknown=[{'batchId': 'x'}])}\t": "accepted",
        payload(stateOperators="none", sink=[1]): "accepted",
        payload(batchId="4"): "invalid",
        payload(batchId=4.5): "invalid",
        payload(batchId=2**63): "invalid",
        payload(runId=12): "invalid",
        payload(timestamp="2023-02-29T02:00:01.500Z"): "invalid",
        payload(timestamp="2024-11-03 02:00:01.500"): "invalid",
        payload().replace("runId", "RunId"): "invalid",
        payload(event="Progress"): "other_event",
        "{}": "other_event",
        payload()[:-1]: "unreadable",
        payload() + " and more": "unreadable",
        payload() + "," + payload(): "unreadable",
        f"[{payload()}]": "unreadable",
        "null": "unreadable",
        "": "unreadable",
        None: "unreadable",
    }
    parsed_df = parse_lines(
        create_df(spark, "listener_log", make_listener_lines(*expected_verdicts))
    )
    assert (
        dict(collect_sorted(parsed_df.select("payload", "verdict")))
        == expected_verdicts
    )


def test_preserves_nested_fields_and_nulls_only_type_mismatches(spark):
    raw_payload = payload(
        name="counts",
        inputRowsPerSecond=3,
        processedRowsPerSecond="fast",
        durationMs={"addBatch": 60, "getBatch": "1"},
        eventTime={"max": "2024-11-03T02:00:00.000Z"},
        stateOperators=[
            {"operatorName": "dedupe", "numRowsTotal": 5, "numRowsRemoved": 1.5},
            3,
        ],
        sources=[{"description": "files", "numInputRows": 9}],
        sink={"description": "console", "numOutputRows": -1},
    )
    (report,) = records(
        extract_progress_reports(
            create_df(spark, "listener_log", make_listener_lines(raw_payload))
        )
    )

    assert (report["query_name"], report["ts"]) == ("counts", timestamp_at(seconds=1.5))
    assert (report["input_rows_per_second"], report["processed_rows_per_second"]) == (
        3.0,
        None,
    )
    assert dict(report["duration_ms"]) == {"addBatch": 60, "getBatch": None}
    assert dict(report["event_time"]) == {"max": "2024-11-03T02:00:00.000Z"}
    operator, invalid_operator = report["state_operators"]
    non_null_fields = {
        name: value for name, value in operator.items() if value is not None
    }
    assert (non_null_fields, invalid_operator) == (
        {"operator_name": "dedupe", "num_rows_total": 5},
        None,
    )
    assert report["sources"] == [{"description": "files", "num_input_rows": 9}]
    assert report["sink"] == {"description": "console", "num_output_rows": -1}


def test_allows_duplicate_keys_in_unknown_fields(spark):
    operators_json = (
        '"stateOperators":[{"numRowsTotal":3,"x":{"k":1,"k":2}},{"numRowsTotal":"4"}]'
    )
    raw_payload = payload(durationMs={"addBatch": 6}).replace(
        "{", f"{{{operators_json},", 1
    )

    (report,) = records(
        extract_progress_reports(
            create_df(
                spark,
                "listener_log",
                make_listener_lines(raw_payload, raw_payload[:-1]),
            )
        )
    )

    assert [operator["num_rows_total"] for operator in report["state_operators"]] == [
        3,
        None,
    ]
    assert (report["batch_id"], dict(report["duration_ms"])) == (4, {"addBatch": 6})


def test_quarantined_lines_are_stored_unchanged(spark, data_dir, output_dir):
    truncated_payload = "{ cut off é\n"
    invalid_payload = payload(batchId="four")
    data_path = add_rows(
        data_dir,
        listener_log=make_listener_lines(
            payload(), truncated_payload, invalid_payload, "{}"
        ),
    )
    telemetry.ingest_progress_lines(spark, data_path, output_dir)

    quarantine_df = spark.read.parquet(f"{output_dir}/ingest_progress_lines/quarantine")
    assert collect_sorted(quarantine_df.drop("commit")) == [
        (1, timestamp_at(), truncated_payload, "unreadable"),
        (2, timestamp_at(), invalid_payload, "invalid"),
    ]


def test_upsert_reports_is_idempotent(spark):
    existing_df = create_df(
        spark,
        "stream_progress",
        [make_report("run", 3, 8)] * 2 + [make_report("run", 4)],
    )
    incoming_lines = make_listener_lines(
        payload(), payload(batchDuration=71), payload(batchId=5)
    )
    lines_df = create_df(spark, "listener_log", incoming_lines)

    first_upsert_df = upsert_reports(existing_df, lines_df).orderBy("batch_id")
    second_upsert_df = upsert_reports(first_upsert_df, lines_df).orderBy("batch_id")

    assert collect_sorted(
        first_upsert_df.select("batch_id", "batch_duration_ms", "action")
    ) == [
        (3, 100, "kept"),
        (4, 71, "replaced"),
        (5, 70, "inserted"),
    ]
    assert records(second_upsert_df.drop("action")) == records(
        first_upsert_df.drop("action")
    )
