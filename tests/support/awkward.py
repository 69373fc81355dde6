"""Generate a small synthetic dataset with many ties, nulls, duplicates and boundary values.

Values are sampled from short lists at and around each threshold, and timestamps use a coarse
granularity, so edge cases that occur once in a million rows of real data are common here.
"""

from __future__ import annotations

import json
import random
from datetime import datetime, timedelta

from streamgauge.sources.schemas import EVENT_TYPE_BY_TABLE, EVENT_TABLES
from streamgauge.sources.telemetry import BATCHES_PER_CHUNK
from tests.support.tables import timestamp_at

NAN, INFINITY = float("nan"), float("inf")
QUERY_NAMES = [
    "minute_counts",
    "Minute_Counts",
    " minute_counts",
    "",
    None,
    "é",
    "￮",
    "😀",
]
TABLE_NAMES = [f"table_{i}" for i in range(14)] + ["TABLE_1", "", None]
RUN_IDS = [f"{prefix}-run-{i}" for i in range(12) for prefix in "aZé"]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for every table, deterministically for a given seed."""
    rng = random.Random(seed)
    progress = [row for run_id in RUN_IDS[:-4] for row in _make_reports(rng, run_id)]
    tables = {
        **{
            name: _with_duplicates(rng, _make_events(rng, name))
            for name in EVENT_TABLES
        },
        "accounts": _make_accounts(rng),
        "stream_runs": [_make_run(rng, run_id) for run_id in RUN_IDS[3:]],
        "stream_progress": _with_duplicates(rng, progress),
        "listener_log": [
            _make_listener_line(rng, line_id, progress) for line_id in range(500)
        ],
        "task_metrics": _with_duplicates(rng, _make_tasks(rng, progress)),
        "cluster_nodes": [_make_node(rng, node_id) for node_id in range(-2, 10)],
        "node_metrics": _with_duplicates(rng, _make_readings(rng)),
    }
    for rows in tables.values():
        rng.shuffle(rows)
    return tables


def _with_duplicates(rng: random.Random, rows: list[dict]) -> list[dict]:
    """Duplicate 10% of the rows and add skew by repeating one row as about a third of the table."""
    return (
        rows + rng.sample(rows, len(rows) // 10) + [rng.choice(rows)] * (len(rows) // 2)
    )


def _random_jitter(rng: random.Random) -> timedelta:
    return timedelta(microseconds=rng.choice([0, 0, 0, 0, 1, -1, 999, -1000]))


def _make_events(rng: random.Random, table_name: str) -> list[dict]:
    event_type = EVENT_TYPE_BY_TABLE.get(table_name, "")
    event_types = [event_type] * 5 + [
        f" {event_type.upper()}  ",
        f"\t{event_type}",
        "LOGİN",
        "error",
        "login",
        "",
        None,
    ]
    delays = [0, 0, 0, 0, 0.5, 1, 9.5, 10, 11, 60, 70, 71, 130, 1440, 1501, -0.5, -8]
    hours = rng.sample([-3, 0, 1, 2, 3], rng.choice([3, 4, 5]))
    minutes = [0, 1, 9, 10, 30, 48, 49, 59]
    rows = []
    for _ in range(250):
        arrived_at = timestamp_at(hours=rng.choice(hours), minutes=rng.choice(minutes))
        arrived_at += timedelta(milliseconds=rng.choice([0, 0, 0, 97, 30_000]))
        event_time = (
            arrived_at - timedelta(minutes=rng.choice(delays)) + _random_jitter(rng)
        )
        rows.append(
            {
                "id": rng.choice(
                    [7, 7, 7, 1, 2, 3, -1, 2**62, None, rng.randrange(60)]
                ),
                "event_time": event_time if rng.random() < 0.93 else None,
                "event_type": rng.choice(event_types),
                "arrived_at": arrived_at,
            }
        )
    return rows


def _make_accounts(rng: random.Random) -> list[dict]:
    # These user names are synthetic.
    user_names = [
        "a.b@example.org",
        "A+b@example.org",
        "a_b_example_org",
        "É@example.org",
    ]
    user_names += ["é@example.org", "two words", "line\n", "", None]
    tiers = ["free", " Free ", "TEAM", "\tteam", "", "  ", "Unknown", "É", None]
    return [
        {
            "id": account_id,
            "user_name": rng.choice(user_names),
            "tier": rng.choice(tiers),
        }
        for account_id in [*range(-1, 3), *range(4, 40)]
    ]


def _query_id(run_id: str) -> str:
    return (
        "04a7Bc9é"[RUN_IDS.index(run_id) % 8] + f"-query-{RUN_IDS.index(run_id) // 17}"
    )


def _make_run(rng: random.Random, run_id: str) -> dict:
    return {
        "run_id": run_id,
        "query_id": _query_id(run_id),
        "query_name": rng.choice(QUERY_NAMES),
        "cluster_id": rng.choice([1, 1, 1, 2, 3, 99, None]),
        "started_at": timestamp_at(minutes=rng.choice([0, 0, 5, 45, 200])),
        "output_mode": rng.choice(
            ["append", "complete", "complete", "Complete", "update"]
        ),
        "trigger_ms": rng.choice([None, 0, -5, 100, 1000, 20_000, 30_000]),
        "watermark_delay": rng.choice([None, "", "10 minutes"]),
        "state_store": rng.choice([None, "default", "rocksdb"]),
        "shuffle_partitions": rng.choice([None, 8, 12, 200]),
        "source_tables": rng.choice(
            [None, *(rng.choices(TABLE_NAMES, k=k) for k in range(4))]
        ),
        "sink_table": rng.choice(TABLE_NAMES),
        "outcome": rng.choice(
            [None, "stopped", "stopped", "FAILED", "failed", "out_of_memory"]
        ),
    }


def _format_timestamp(ts: datetime) -> str:
    return ts.isoformat(timespec="milliseconds").replace("+00:00", "Z")


def _maybe_malformed_timestamp(rng: random.Random, ts: datetime) -> str | None:
    invalid_values = [
        "2023-02-29T00:00:00.000Z",
        "2024-11-03T24:00:00.000Z",
        "2024-11-03T02:00:60.000Z",
    ]
    invalid_values += [
        "2024-11-03T02:00:00Z",
        f"{_format_timestamp(ts)}\n",
        "1970-01-01T00:00:00.000Z",
        "",
        None,
    ]
    return _format_timestamp(ts) if rng.random() < 0.85 else rng.choice(invalid_values)


def _maybe_null(rng: random.Random, value: object) -> object:
    return value if rng.random() < 0.92 else None


def _make_reports(rng: random.Random, run_id: str) -> list[dict]:
    """Generate a run's progress reports. Batch IDs and timestamps cross many chunk boundaries."""
    batch_id = rng.choice([0, 0, -7, BATCHES_PER_CHUNK - 9, 2**60])
    id_steps = rng.choice([[1], [1, 1, 2], [1, 1, 1, BATCHES_PER_CHUNK]])
    size_steps = rng.choice([[0], [1, 5, 0], [3] * 14 + [0, -2], [4, -4]])
    num_operators, ts, state_size = (
        rng.choice([0, 1, 1, 2]),
        timestamp_at(minutes=rng.randrange(20)),
        1000,
    )
    watermark, is_idle, is_lagging, is_source_idle = (
        _format_timestamp(ts),
        False,
        False,
        False,
    )
    rows = []
    for _ in range(rng.choice([1, 2, 5, 12, 20, 45, 60])):
        batch_id += rng.choice(id_steps)
        ts += timedelta(
            seconds=rng.choice([0, 1, 1, 5, 5, 30, 60, 61, 90, 91, 600, -2])
        )
        state_size += rng.choice(size_steps)
        is_idle = rng.random() < (0.7 if is_idle else 0.1)
        is_lagging, is_source_idle = is_lagging ^ (
            rng.random() < 0.2
        ), is_source_idle ^ (rng.random() < 0.1)
        watermark = (
            watermark if rng.random() < 0.88 else _maybe_malformed_timestamp(rng, ts)
        )
        phase_names = ["addBatch", "AddBatch", "getBatch", "triggerExecution"]
        phase_durations = {
            name: rng.choice([None, 0, 5, 5, 90]) for name in rng.sample(phase_names, 3)
        }
        sources = [
            {
                "description": _maybe_null(rng, name),
                "num_input_rows": _maybe_null(rng, count),
            }
            for name, count in (
                ("b", 0 if is_source_idle else 3),
                ("B", rng.choice([0, 0, 0, 1])),
            )
        ]
        state_operators = [
            _make_state_operator(rng, state_size, reliable=i == 0)
            for i in range(num_operators)
        ]
        rows.append(
            {
                "query_name": rng.choice(QUERY_NAMES),
                "query_id": _query_id(run_id),
                "run_id": run_id,
                "batch_id": batch_id,
                "ts": ts,
                "batch_duration_ms": rng.choice(
                    [0, 100, 100, 100, 101, 106, 107, 1000, 30_000]
                ),
                "num_input_rows": 0 if is_idle else rng.choice([1, 50, 9000]),
                "input_rows_per_second": _make_rate(rng, 20.5 if is_lagging else 10.0),
                "processed_rows_per_second": _make_rate(rng, 10.0),
                "duration_ms": _maybe_null(rng, phase_durations),
                "event_time": _maybe_null(
                    rng,
                    {
                        "watermark": watermark,
                        "max": _maybe_malformed_timestamp(rng, ts),
                    },
                ),
                "state_operators": _maybe_null(rng, state_operators),
                "sources": rng.choice([sources] * 8 + [[None, *sources], [], None]),
                "sink": _maybe_null(
                    rng,
                    {
                        "num_output_rows": rng.choice(
                            [-1, 0, None, state_size, state_size]
                        )
                    },
                ),
            }
        )
    return rows


def _make_rate(rng: random.Random, base_rate: float) -> float | None:
    return (
        base_rate
        if rng.random() < 0.93
        else rng.choice([None, NAN, INFINITY, -INFINITY, -0.0])
    )


def _make_state_operator(
    rng: random.Random, state_size: int, reliable: bool
) -> dict | None:
    operator = {
        "operator_name": rng.choice(["stateStoreSave", "dedupe", None]),
        "num_rows_total": state_size if reliable else rng.choice([0, None]),
        "num_rows_updated": rng.choice([0, 3, None]),
        "num_rows_removed": rng.choice([0, 2, None]),
        "memory_used_bytes": _maybe_null(rng, state_size * 64),
        "num_rows_dropped_by_watermark": rng.choice([0] * 20 + [None, 4]),
        "num_shuffle_partitions": rng.choice([8, 8, 12, None]),
    }
    return operator if reliable else _maybe_null(rng, operator)


def _make_listener_line(rng: random.Random, line_id: int, progress: list[dict]) -> dict:
    """Generate a listener log line. Many payloads are intentionally malformed."""
    report = rng.choice(progress[::12])
    state_sizes = [5, 7, "5", 1.5, 2.0, None, True, 2**63]
    body = {
        "event": rng.choice(
            ["progress"] * 5 + ["started", "idle", "terminated", "terminated"]
        ),
        "id": report["query_id"],
        "runId": report["run_id"],
        "batchId": report["batch_id"] + rng.choice([0, 0, -1]),
        "timestamp": _maybe_malformed_timestamp(
            rng, timestamp_at(minutes=rng.randrange(3))
        ),
        "batchDuration": rng.randrange(1000),
        "numInputRows": rng.choice([0, 12, -(2**63), 2**63 - 1]),
        "stateOperators": [
            {"numRowsTotal": n} for n in rng.sample(state_sizes, rng.randrange(4))
        ],
        "exception": rng.choice(
            [None, "Boom: a: b\nc", "Boom\nat: x", "Bare", "", ":", 5, {}]
        ),
    }
    if rng.random() < 0.3:
        invalid_values = [
            None,
            12,
            "12",
            1.0,
            1e30,
            2**63,
            True,
            [],
            [1, None],
            {},
            "Progress",
        ]
        body[rng.choice(list(body))] = rng.choice(invalid_values)
    if rng.random() < 0.1:
        key = rng.choice(list(body))
        body[key.upper()] = body.pop(key)
    shuffled = dict(rng.sample(list(body.items()), len(body)))
    text = json.dumps(
        shuffled, indent=rng.choice([None, 1]), ensure_ascii=rng.random() < 0.5
    )
    malformed = [
        None,
        "",
        " ",
        "null",
        "17",
        '"text"',
        "plain text",
        "{}",
        f"[{text}]",
        f"{text}]",
    ]
    malformed += [
        f"{text} trailing",
        f"{text},{text}",
        f"{text}{text}",
        f"{text},{text}] x",
    ]
    malformed += [
        text[: rng.randrange(len(text))],
        text[:-1],
        text.replace('"', "'"),
        f" {text}\n",
    ]
    payload = text if rng.random() < 0.75 else rng.choice(malformed)
    return {
        "line_id": line_id,
        "received_at": timestamp_at(seconds=rng.randrange(3)),
        "payload": payload,
    }


def _make_tasks(rng: random.Random, progress: list[dict]) -> list[dict]:
    slow_batches = [row for row in progress if row["batch_duration_ms"] >= 30_000]
    batches = (
        slow_batches
        + rng.sample(progress, 10)
        + [{"run_id": "unknown", "batch_id": 0}] * 20
    )
    return [
        {
            "task_id": task_id,
            "run_id": batch["run_id"],
            "batch_id": batch["batch_id"],
            "stage_no": rng.randrange(2),
            "partition_no": rng.randrange(4),
            "attempt": 0,
            "succeeded": rng.random() < 0.85,
            "node_id": [None, 1, 1, 1, *range(-2, 8), 99][task_id % 15],
            "run_ms": rng.choice([0, 10, 10, 10, 30, 31, 500]),
            "gc_ms": rng.choice([None, 0, 4]),
            "records_read": rng.choice([None, 0, 0, 100]),
            "shuffle_bytes": rng.choice([None, 0, 2048]),
            "spill_bytes": rng.choice([None] * 8 + [0] * 8 + [1]),
            "output_bytes": rng.choice([None, 0, 2**20 - 1, 2**20, 2**27]),
        }
        for task_id, batch in enumerate(rng.choices(batches, k=700), start=-3)
    ]


def _make_node(rng: random.Random, node_id: int) -> dict:
    return {
        "node_id": node_id,
        "cluster_id": rng.choice([1, 1, 2, 3]),
        "node_role": rng.choice(["driver", "driver", "worker", "worker", "Worker"]),
        "instance_type": [None, "small", "large"][node_id % 3],
        "cores": rng.choice([0, 4]),
        "memory_bytes": rng.choice([None, None, 0, 20_000, 2**34]),
    }


def _make_readings(rng: random.Random) -> list[dict]:
    counters = ["net_in_bytes", "gc_time_ms"]
    rows = []
    for node_id in range(-2, 12):
        for metric in ["cpu_pct", "CPU_PCT", "heap_used_bytes", *counters]:
            drift = rng.choice([0, 0, 2])
            for minute in rng.sample(range(-30, 150, 5), rng.choice([1, 5, 6, 7, 14])):
                base_value = rng.choice([20.5, 79.9, 80.0, 95.0]) + drift * minute
                rows.append(
                    {
                        "node_id": node_id,
                        "sampled_at": timestamp_at(minutes=minute),
                        "metric": metric,
                        "is_counter": (metric in counters) ^ (rng.random() < 0.05),
                        "reading": _make_rate(rng, base_value),
                    }
                )
    return rows
