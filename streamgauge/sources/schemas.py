"""Schema definitions for every table the library reads."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

_STRING = StringType()
_INT = IntegerType()
_LONG = LongType()
_DOUBLE = DoubleType()
_BOOLEAN = BooleanType()
_TIMESTAMP = TimestampType()


def _struct(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


BASE_TABLE = "input_table"
LOGIN_TABLES = ("login_events", "late_login_events")
ERROR_TABLES = ("error_events", "late_error_events")
TYPED_EVENT_TABLES = LOGIN_TABLES + ERROR_TABLES
EVENT_TABLES = (BASE_TABLE, *TYPED_EVENT_TABLES)

# Expected event type for each typed event table.
EVENT_TYPE_BY_TABLE = dict.fromkeys(LOGIN_TABLES, "login") | dict.fromkeys(
    ERROR_TABLES, "error"
)

STATE_OPERATOR_SCHEMA = _struct(
    operator_name=_STRING,
    num_rows_total=_LONG,
    num_rows_updated=_LONG,
    num_rows_removed=_LONG,
    memory_used_bytes=_LONG,
    num_rows_dropped_by_watermark=_LONG,
    num_shuffle_partitions=_LONG,
)

PROGRESS_SCHEMA = _struct(
    query_name=_STRING,
    query_id=_STRING,
    run_id=_STRING,
    batch_id=_LONG,
    ts=_TIMESTAMP,
    batch_duration_ms=_LONG,
    num_input_rows=_LONG,
    input_rows_per_second=_DOUBLE,
    processed_rows_per_second=_DOUBLE,
    duration_ms=MapType(_STRING, _LONG),
    event_time=MapType(_STRING, _STRING),
    state_operators=ArrayType(STATE_OPERATOR_SCHEMA),
    sources=ArrayType(_struct(description=_STRING, num_input_rows=_LONG)),
    sink=_struct(description=_STRING, num_output_rows=_LONG),
)

SCHEMAS = {
    BASE_TABLE: _struct(id=_LONG, event_time=_TIMESTAMP, arrived_at=_TIMESTAMP),
    **dict.fromkeys(
        TYPED_EVENT_TABLES,
        _struct(
            id=_LONG, event_time=_TIMESTAMP, event_type=_STRING, arrived_at=_TIMESTAMP
        ),
    ),
    "accounts": _struct(id=_LONG, user_name=_STRING, tier=_STRING),
    "stream_runs": _struct(
        run_id=_STRING,
        query_id=_STRING,
        query_name=_STRING,
        cluster_id=_LONG,
        started_at=_TIMESTAMP,
        output_mode=_STRING,
        trigger_ms=_LONG,
        watermark_delay=_STRING,
        state_store=_STRING,
        shuffle_partitions=_INT,
        source_tables=ArrayType(_STRING),
        sink_table=_STRING,
        outcome=_STRING,
    ),
    "stream_progress": PROGRESS_SCHEMA,
    "listener_log": _struct(line_id=_LONG, received_at=_TIMESTAMP, payload=_STRING),
    "task_metrics": _struct(
        task_id=_LONG,
        run_id=_STRING,
        batch_id=_LONG,
        stage_no=_INT,
        partition_no=_INT,
        attempt=_INT,
        succeeded=_BOOLEAN,
        node_id=_LONG,
        run_ms=_LONG,
        gc_ms=_LONG,
        records_read=_LONG,
        shuffle_bytes=_LONG,
        spill_bytes=_LONG,
        output_bytes=_LONG,
    ),
    "cluster_nodes": _struct(
        node_id=_LONG,
        cluster_id=_LONG,
        host_name=_STRING,
        node_role=_STRING,
        instance_type=_STRING,
        cores=_INT,
        memory_bytes=_LONG,
    ),
    "node_metrics": _struct(
        node_id=_LONG,
        sampled_at=_TIMESTAMP,
        metric=_STRING,
        is_counter=_BOOLEAN,
        reading=_DOUBLE,
    ),
}


class SchemaMismatchError(ValueError):
    """Raised when a DataFrame or table does not match its declared schema."""


def diff_schemas(
    expected: StructType, actual: StructType, *, allow_extra: bool
) -> list[str]:
    """Return a message for each schema mismatch, or an empty list if ``actual`` conforms."""
    expected_types = {field.name: field.dataType.simpleString() for field in expected}
    actual_types = {field.name: field.dataType.simpleString() for field in actual}
    mismatches = []
    for name, expected_type in expected_types.items():
        if name not in actual_types:
            mismatches.append(f"column {name} is missing")
        elif actual_types[name] != expected_type:
            mismatches.append(
                f"column {name} is {actual_types[name]}, not {expected_type}"
            )
    if not allow_extra:
        extra_columns = [name for name in actual_types if name not in expected_types]
        mismatches += [f"column {name} is not declared" for name in extra_columns]
    return mismatches
