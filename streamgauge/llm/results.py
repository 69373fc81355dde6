"""Checkpoint pipeline stage results so that an interrupted run can resume."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_xor, xxhash64

from streamgauge.llm.tasks import shuffle_cleanup
from streamgauge.sources.files import Location

_METADATA_FILE = "_record.json"

log = logging.getLogger(__name__)


class StageResultStore:
    """A directory with one Parquet table per completed stage, all derived from the same ``inputs``.

    Each table is written to a hidden staging path and committed with a single rename, so any table
    that exists is complete. Its metadata records a digest of the input files' paths, sizes and
    modification times.
    """

    def __init__(self, folder: Location, inputs: Iterable[Location]) -> None:
        reader = folder.spark.read.format("binaryFile").option(
            "recursiveFileLookup", True
        )
        files = reader.load([table.pattern for table in inputs])
        digest = bit_xor(xxhash64("path", "length", "modificationTime"))
        self._folder = folder
        self._digest = files.agg(digest).first()[0]

    def of(self, name: str, compute: Callable[[], DataFrame]) -> DataFrame:
        """Load a stage's result, computing and writing it first if it is missing.

        Raises ``FileExistsError`` if the stored result was built from different inputs.
        """
        spark = self._folder.spark
        table = self._folder / name
        if not table.exists():
            df, staging_dir = compute(), self._folder.draft()
            with shuffle_cleanup(spark):
                df.write.parquet(staging_dir.path)
            (staging_dir / _METADATA_FILE).write_json({"inputs": self._digest})
            staging_dir.rename(table)
        elif (table / _METADATA_FILE).read_json()["inputs"] != self._digest:
            raise FileExistsError(
                f"{table.path} was made from other input; take a new folder"
            )
        log.info("stage %s is stored in %s", name, table.path)
        return spark.read.parquet(table.pattern)
