"""Plain Parquet tables with atomic commits.

Each write goes to a hidden staging directory and is committed by a single rename to ``commit=N``.
A job that fails before the rename leaves no visible data, and a stream that uses its batch ID as N
cannot commit a batch twice. Each table supports only one writer at a time.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.types import LongType, StructField, StructType

from streamgauge.sources.files import Location
from streamgauge.sources.schemas import SCHEMAS, SchemaMismatchError, diff_schemas
from streamgauge.sources.tables import to_parquet_bytes, stream_files, table_location
from streamgauge.sources.workspace import reused

COMMIT = "commit"
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

_METADATA_FILE = "_record.json"
_WHOLE_TABLE = ""
_NEW, _OLD = "new", "replaced_"


class StoredTable:
    """A table updated through numbered commits, each a directory with optional JSON metadata."""

    def __init__(
        self,
        location: Location,
        schema: StructType,
        partition_by: str | None = None,
        options: Mapping[str, Any] | None = None,
    ) -> None:
        self.location = self._history = location
        self.schema = StructType(
            [StructField(field.name, field.dataType) for field in schema]
        )
        self.partition_by = partition_by
        self.options = dict(options or {})

    def commits(self) -> list[int]:
        """Return the published commit numbers in ascending order."""
        parts = (name.partition("=") for name in self._history.names())
        return sorted(int(number) for key, _, number in parts if key == COMMIT)

    def has(self, commit: int) -> bool:
        """Return whether the given commit has been published."""
        return self.folder(commit).exists()

    def record(self, commit: int) -> Any:
        """Read the metadata stored with a commit."""
        return (self.folder(commit) / _METADATA_FILE).read_json()

    def last_record(self) -> Any:
        """Return the latest commit's metadata, or None if there are no commits."""
        commits = self.commits()
        return self.record(commits[-1]) if commits else None

    def require_columns(self, rows: DataFrame) -> None:
        """Raise ``SchemaMismatchError`` unless column names and types match the table exactly."""
        if mismatches := diff_schemas(self.schema, rows.schema, allow_extra=False):
            raise SchemaMismatchError(
                f"rows for {self.location.path}: {'; '.join(mismatches)}"
            )

    def folder(self, commit: int) -> Location:
        """Return a commit's directory, which may not exist yet."""
        return self._history / f"{COMMIT}={commit}"

    def write_into(self, staging_dir: Location, rows: DataFrame) -> Location:
        """Append rows to a staging directory and return that directory."""
        self.require_columns(rows)
        writer = rows.select(*self.schema.names).write.options(**self.options)
        writer.parquet(staging_dir.path, mode="append", partitionBy=self.partition_by)
        return staging_dir

    def publish(
        self, staging_dir: Location, commit: int | None = None, record: Any = None
    ) -> int:
        """Commit a staging directory under the given or next commit number and return the number."""
        commit = max(self.commits(), default=0) + 1 if commit is None else commit
        if record is not None:
            (staging_dir / _METADATA_FILE).write_json(record)
        staging_dir.rename(self.folder(commit))
        return commit

    def _scan(
        self, directories: Iterable[Location], *extra_fields: StructField
    ) -> DataFrame:
        schema = StructType([*self.schema, *extra_fields])
        reader = self.location.spark.read.schema(schema)
        if patterns := [
            directory.pattern for directory in directories if directory.exists()
        ]:
            reader = reader.option("basePath", self.location.path)
        return reader.parquet(*patterns).select(*schema.names)


class AppendTable(StoredTable):
    """An append-only table readable by any Parquet reader or file stream."""

    def append(
        self, rows: DataFrame, commit: int | None = None, record: Any = None
    ) -> int:
        """Append rows and return the commit number."""
        return self.publish(
            self.write_into(self.location.draft(), rows), commit, record
        )

    def append_records(self, records: Iterable[Mapping[str, Any]], commit: int) -> None:
        """Append a few records from the driver, since a Spark job might wait for a free core."""
        staging_dir = self.location.draft()
        (staging_dir / "records.parquet").write_bytes(
            to_parquet_bytes(records, self.schema)
        )
        self.publish(staging_dir, commit)

    def read(self, *, with_commit: bool = False) -> DataFrame:
        """Read all committed rows, optionally including each row's commit number."""
        rows = self._scan([self.location], StructField(COMMIT, LongType()))
        return rows if with_commit else rows.drop(COMMIT)

    def read_commit(self, commit: int) -> DataFrame:
        """Read the rows added by a single commit."""
        return self._scan([self.folder(commit)])

    def stream(self) -> DataFrame:
        """Read the table as a stream of existing and newly appended rows."""
        self.location.make_folder()
        return stream_files(self.location, self.schema)


def open_data_table(data_dir: Location, name: str) -> AppendTable:
    """Open an input table in the data directory for appending."""
    location = table_location(data_dir.spark, data_dir.path, name)
    # Spark would silently skip existing files once commit directories are added alongside them.
    if not all(entry.startswith(f"{COMMIT}=") for entry in location.names()):
        raise FileExistsError(f"{location.path} holds the files of another writer")
    return AppendTable(location, SCHEMAS[name])


class SnapshotTable(StoredTable):
    """A table whose directory holds only the current snapshot, overwritten fully or by partition.

    Writes are committed to a hidden sibling directory, then swapped in by renames. If a job fails
    mid-swap, reopening the table completes it. Replaced files are deleted if this instance wrote
    them; files from earlier runs remain in the hidden directory under ``commit=N/replaced*``.
    """

    def __init__(self, location: Location, schema: StructType, **kwargs: Any) -> None:
        super().__init__(location, schema, **kwargs)
        self._history = location.hidden_twin()
        self._written: set[str] = set()
        self._spent: Location | None = None
        for commit in self.commits()[-1:]:
            self._swap(commit)

    def has(self, commit: int) -> bool:
        return commit <= max(self.commits(), default=-1)

    def read(self, partitions: Iterable[Any] | None = None) -> DataFrame:
        """Read the whole table, or only the partitions with the given date or numeric values."""
        return self._scan(self.location / name for name in self._names(partitions))

    def replace(
        self,
        rows: DataFrame,
        commit: int | None = None,
        partitions: Iterable[Any] | None = None,
        audit: Callable[[DataFrame], None] | None = None,
    ) -> None:
        """Overwrite the whole table or the given partitions with ``rows``.

        ``audit`` is called with the staged rows and can raise to abort the commit.
        """
        output_dir = self.write_into(self._history.draft(), rows)
        if audit:
            audit(
                self.location.spark.read.schema(self.schema).parquet(output_dir.pattern)
            )
        self.adopt(output_dir, commit, partitions)

    def merge(
        self,
        changes_df: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        commit: int | None = None,
    ) -> None:
        """Write ``merge_fn(existing rows, changes_df)``, rewriting only the affected partitions."""
        if self.partition_by is None:
            self.replace(merge_fn(self.read(), changes_df), commit)
            return
        with reused(changes_df):
            partitions = [
                value
                for (value,) in changes_df.select(self.partition_by)
                .distinct()
                .collect()
            ]
            self.replace(
                merge_fn(self.read(partitions), changes_df), commit, partitions
            )

    def adopt(
        self,
        output_dir: Location,
        commit: int | None = None,
        partitions: Iterable[Any] | None = None,
    ) -> None:
        """Like :meth:`replace`, but commit a directory of files the caller has just written."""
        names = self._names(partitions)
        staging_dir = self._history.draft()
        has_rows = {name: (output_dir / name).exists() for name in names}
        output_dir.rename(staging_dir / _NEW)
        commit = self.publish(staging_dir, commit, has_rows)
        self._swap(commit)

        for name in names if _WHOLE_TABLE in self._written else names & self._written:
            (self.folder(commit) / f"{_OLD}{name}").remove()
        if self._spent and set(self._spent.names()) <= {_NEW}:
            self._spent.remove()
        self._written, self._spent = self._written | names, self.folder(commit)

    def _names(self, partitions: Iterable[Any] | None) -> set[str]:
        if partitions is None:
            return {_WHOLE_TABLE}
        values = (NULL_PARTITION if value is None else value for value in partitions)
        return {f"{self.partition_by}={value}" for value in values}

    def _swap(self, commit: int) -> None:
        for name, has_rows in self.record(commit).items():
            current_dir = self.location / name
            new_dir = self.folder(commit) / _NEW / name
            if current_dir.exists() and (new_dir.exists() or not has_rows):
                current_dir.rename(self.folder(commit) / f"{_OLD}{name}")
            if new_dir.exists():
                new_dir.rename(current_dir)
