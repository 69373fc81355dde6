"""Tests that stored tables commit atomically and never delete data they did not write."""

from __future__ import annotations

from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.sql.functions import col, lit, nullif

from streamgauge.sources.files import Location
from streamgauge.sources.schemas import SchemaMismatchError
from streamgauge.sources.stored import AppendTable, SnapshotTable, open_data_table
from streamgauge.sources.tables import read_table
from streamgauge.sources.workspace import (
    CHECKPOINT_DIR_KEY,
    materialize,
    get_shared_folder,
)
from streamgauge.streaming.sinks import append_sink
from tests.support.faults import crash_at
from tests.support.tables import add_rows, make_event, collect_sorted


@pytest.fixture
def numbers(spark):
    """Return a factory for id-range DataFrames; ``part`` is the id's last digit, or null if 0."""
    part = nullif(col("id") % 10, lit(0))
    return lambda *bounds: spark.range(*bounds, numPartitions=1).withColumn(
        "part", part
    )


def test_interrupted_append_is_not_visible_to_readers(folder, numbers):
    table = AppendTable(folder, numbers(1).schema)
    table.append(numbers(1, 3))
    with crash_at("commit=2", after=False):
        table.append(numbers(3, 5))

    assert collect_sorted(table.read()) == [(1, 1), (2, 2)]
    assert table.append(numbers(3, 5)) == 2
    assert table.read().count() == 4


def test_append_sink_is_idempotent_on_batch_replay(folder, numbers):
    table = AppendTable(folder, numbers(1).schema)
    sink = append_sink(table)
    for batch_id in (0, 1, 1):
        sink(numbers(batch_id, batch_id + 1), batch_id)

    assert collect_sorted(table.read()) == [(0, None), (1, 1)]


@pytest.mark.parametrize(
    ("columns", "complaint"),
    [
        (["id"], "column part is missing"),
        (["id", "string(part) AS part"], "column part is string, not bigint"),
        (["*", "1 AS extra"], "column extra is not declared"),
    ],
)
def test_append_rejects_schema_mismatch(folder, numbers, columns, complaint):
    table = AppendTable(folder, numbers(1).schema)
    with pytest.raises(SchemaMismatchError, match=complaint):
        table.append(numbers(1).selectExpr(*columns))
    assert table.read().count() == 0


def test_failed_audit_preserves_previous_snapshot(folder, numbers):
    table = SnapshotTable(folder, numbers(1).schema)
    table.replace(numbers(1, 2))

    def fail_audit(staged_df):
        raise ValueError(f"{staged_df.count()} rows are too many")

    with pytest.raises(ValueError, match="5 rows"):
        table.replace(numbers(5), audit=fail_audit)
    assert collect_sorted(table.read()) == [(1, 1)]


def test_merge_rewrites_only_changed_partitions(folder, numbers):
    table = SnapshotTable(folder, numbers(1).schema, partition_by="part")
    table.replace(numbers(3))
    original_files = table.read([2]).inputFiles()

    table.merge(
        numbers(10, 12),
        lambda existing_df, changes_df: existing_df.unionByName(changes_df),
    )

    assert collect_sorted(table.read()) == [
        (0, None),
        (1, 1),
        (2, 2),
        (10, None),
        (11, 1),
    ]
    assert table.read([2]).inputFiles() == original_files


def test_run_deletes_only_its_own_old_snapshots(spark, folder, numbers, tmp_path):
    SnapshotTable(folder, numbers(1).schema).replace(numbers(1))
    reopened_table = SnapshotTable(folder, numbers(1).schema)
    for size in (2, 3, 4, 5):
        reopened_table.replace(numbers(size))

    parquet_dirs = {
        str(file.parent.relative_to(tmp_path)) for file in tmp_path.rglob("*.parquet")
    }
    assert parquet_dirs == {"output", "_output/commit=2/replaced_"}
    assert spark.read.parquet(folder.path).count() == 5


@pytest.mark.parametrize("after", [False, True])
@pytest.mark.parametrize(
    ("partitions", "moment", "expected"),
    [
        (None, "replaced_", [(11, 1)]),
        ([1, 2], "replaced_part=1", [(0, None), (11, 1)]),
        ([1, 2], "output/part=1", [(0, None), (11, 1)]),
    ],
)
def test_next_run_completes_interrupted_swap(
    spark, folder, numbers, partitions, moment, expected, after
):
    table = SnapshotTable(folder, numbers(1).schema, partition_by="part")
    table.replace(numbers(3))
    with crash_at(moment, after=after):
        table.replace(numbers(11, 12), partitions=partitions)

    assert SnapshotTable(folder, table.schema, partition_by="part").has(2)
    assert collect_sorted(spark.read.parquet(folder.path)) == expected


def test_open_data_table_rejects_table_from_another_writer(spark, data_dir):
    data_location = Location(spark, add_rows(data_dir, input_table=[make_event(1, 0)]))
    with pytest.raises(FileExistsError, match="another writer"):
        open_data_table(data_location, "input_table")


def test_paths_may_contain_spaces_and_glob_characters(spark, tmp_path: Path):
    data = add_rows(tmp_path / "in [a]{b}*", input_table=[make_event(1, 0)])
    df = read_table(spark, data, "input_table")
    table = AppendTable(Location(spark, data) / "copy?", df.schema)
    table.append(df)

    assert table.read().count() == 1


def test_materialize_checkpoints_to_shared_folder(spark, numbers):
    folder_name = Path(get_shared_folder(spark).path).name
    assert all(
        f"/{folder_name}/" in file for file in materialize(numbers(3)).inputFiles()
    )


def test_get_shared_folder_raises_on_cluster_without_checkpoint_dir(spark):
    sc = spark.sparkContext
    with (
        patch.object(sc, "master", "yarn"),
        patch.object(sc, "getCheckpointDir", return_value=None),
        patch.object(spark.conf, "get", return_value=None),
        pytest.raises(RuntimeError, match=CHECKPOINT_DIR_KEY),
    ):
        get_shared_folder(spark)
