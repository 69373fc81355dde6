"""Path operations on the cluster's configured Hadoop file system."""

from __future__ import annotations

import json
import re
import uuid
from dataclasses import dataclass, field
from functools import cached_property
from typing import Any

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Location:
    """A file or directory accessed through the session's Hadoop configuration."""

    spark: SparkSession = field(repr=False, compare=False)
    path: str

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    @cached_property
    def _hadoop_path(self) -> Any:
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _file_system(self) -> Any:
        return self._hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    @property
    def pattern(self) -> str:
        """The path with glob characters escaped, so Spark readers match it literally."""
        return re.sub(r"([\\{}\[\]*?])", r"\\\1", self.path)

    @property
    def uri(self) -> str:
        """The fully qualified URI, which resolves the same way on every node."""
        return self._file_system.makeQualified(self._hadoop_path).toString()

    @property
    def is_local(self) -> bool:
        return self._file_system.getUri().getScheme() == "file"

    def exists(self) -> bool:
        return self._file_system.exists(self._hadoop_path)

    def is_file(self) -> bool:
        return self._file_system.isFile(self._hadoop_path)

    def names(self) -> list[str]:
        """Return the sorted non-hidden entry names, or an empty list if the path is missing."""
        if not self.exists():
            return []
        entries = self._file_system.listStatus(self._hadoop_path)
        names = (entry.getPath().getName() for entry in entries)
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def draft(self) -> Location:
        """Return a unique staging path in this directory that Spark readers ignore."""
        return self / f"_draft-{uuid.uuid4().hex}"

    def hidden_twin(self) -> Location:
        """Return a hidden sibling path, named after this one, that Spark readers ignore."""
        parent, _, name = self.uri.rpartition("/")
        # Spark reads a name containing "=" as a partition, even with a leading underscore.
        return Location(self.spark, f"{parent}/_{name.replace('=', '-')}")

    def make_folder(self) -> None:
        self._file_system.mkdirs(self._hadoop_path)

    def rename(self, target: Location) -> None:
        """Move this path to ``target``, which must not exist, creating parent directories."""
        if target.exists():
            raise FileExistsError(target.path)
        if not self._file_system.exists(parent := target._hadoop_path.getParent()):
            self._file_system.mkdirs(parent)
        if not self._file_system.rename(self._hadoop_path, target._hadoop_path):
            raise OSError(f"could not rename {self.path} to {target.path}")

    def remove(self) -> None:
        """Delete this path recursively. Use only on data the caller wrote in the current run."""
        self._file_system.delete(self._hadoop_path, True)

    def write_bytes(self, content: bytes) -> None:
        """Write a small file, failing if it already exists."""
        stream = self._file_system.create(self._hadoop_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def write_json(self, content: Any) -> None:
        self.write_bytes(json.dumps(content).encode())

    def read_json(self) -> Any:
        """Read and parse a small JSON file."""
        stream = self._file_system.open(self._hadoop_path)
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()
