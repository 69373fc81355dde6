"""Helpers for running NumPy code in Spark tasks on batches of bounded size."""

from __future__ import annotations

import io
import math
import zipfile
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager
from itertools import pairwise
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, struct

from streamgauge.llm.arrays import lengths_to_offsets, run_start_mask
from streamgauge.session import conf_overrides
from streamgauge.sources.workspace import new_unique_folder, materialize

SLICE_BYTES = 2 << 20
BUCKETS_PER_TASK = 8

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_contexts_with_library: WeakSet[SparkContext] = WeakSet()


def ship_library(spark: SparkSession) -> None:
    """Ship this package to executors once per SparkContext, so it need not be installed on them."""
    sc = spark.sparkContext
    package_dir = Path(__file__).parents[1]
    if sc in _contexts_with_library or not package_dir.is_dir():
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    folder = new_unique_folder(spark, package_dir.name)
    zip_file = folder / f"{folder.path.rpartition('/')[2]}.zip"
    zip_file.write_bytes(zip_buffer.getvalue())
    sc.addPyFile(zip_file.path)
    _contexts_with_library.add(sc)


def text_slices(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Return row slices of about ``slice_bytes`` of text each, without splitting any text."""
    starts = lengths_to_offsets(pc.binary_length(texts).to_numpy())[:-1]
    slice_starts = np.flatnonzero(run_start_mask(starts // slice_bytes)).tolist()
    return (slice(start, stop) for start, stop in pairwise([*slice_starts, len(texts)]))


def make_text_udf(
    spark: SparkSession,
    func: Callable[..., pa.Array],
    return_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Callable[..., Column]:
    """Build an Arrow UDF that applies ``func`` to slices of its columns; the first must be text."""
    ship_library(spark)

    def apply_to_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for row_slice in text_slices(batch.field(0), slice_bytes):
                yield func(*batch[row_slice].flatten())

    # Mark as nondeterministic so the optimizer won't inline it into every filter and expression.
    udf = arrow_udf(apply_to_slices, return_type).asNondeterministic()
    return lambda *cols: udf(struct(*cols))


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def bucket_count(spark: SparkSession, total_size: int, max_bucket_size: int) -> int:
    """Return the bucket count for ``max_bucket_size``, with at least one per shuffle partition."""
    return max(shuffle_partitions(spark), math.ceil(total_size / max_bucket_size))


def apply_by_bucket(
    df: DataFrame, num_buckets: int, func: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    """Repartition evenly by the integer ``bucket`` column and apply ``func`` to each bucket."""
    num_partitions = bucket_count(df.sparkSession, num_buckets, BUCKETS_PER_TASK)
    grouped = df.repartitionById(num_partitions, "bucket").groupBy("bucket")
    return grouped.applyInArrow(lambda table: func(table), schema)


def shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Make Spark delete shuffle files when an action ends rather than at garbage collection."""
    return conf_overrides(spark, {_SHUFFLE_CLEANUP_KEY: "true"})


def settle(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the shared folder and clean up its shuffle files."""
    with shuffle_cleanup(df.sparkSession):
        return materialize(df)
