"""Shuffle many small integer records as packed blocks ("parcels"), one row per mapper and bucket.

A corpus has about as many sliding windows as words, so one Spark row per window would be several
times larger than the text. Within a block, each field uses frame-of-reference encoding and takes
only as many bytes as its value range requires.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from streamgauge.llm.arrays import (
    binary_array,
    byte_view,
    sliding_8_byte_view,
    lengths_to_offsets,
    run_start_mask,
)
from streamgauge.llm.tasks import apply_by_bucket

SHUFFLE_BLOCK_SCHEMA = (
    "bucket int, size long, lows array<long>, widths array<tinyint>, records binary"
)

_MASKS = np.array([(1 << 8 * width) - 1 for width in range(9)], np.uint64).view(
    np.int64
)


@dataclass(frozen=True)
class ShuffleRouter:
    """Route records to ``buckets`` buckets through one or more shuffle stages.

    Each mapper emits at most ``fan_out`` blocks, which keeps the blocks large. If there are more
    buckets than that, a block is sent to an intermediate bucket within the destination's bucket
    range (its span), where it is repacked for another shuffle.
    """

    buckets: int
    fan_out: int

    def pack(self, bucket_ids: np.ndarray, *fields: np.ndarray) -> pa.Table:
        """Pack records, given as equal-length int64 arrays, into blocks routed to their buckets."""
        return _pack(self._spans()[0], bucket_ids, fields)

    def deliver(
        self, parcels: DataFrame, func: Callable[..., pa.Table], schema: str
    ) -> DataFrame:
        """Shuffle the blocks and call ``func`` once per bucket with the fields of all its records."""
        for span, finer in pairwise(self._spans()):
            parcels = apply_by_bucket(
                parcels,
                self.buckets,
                partial(_repack, span, finer),
                SHUFFLE_BLOCK_SCHEMA,
            )
        return apply_by_bucket(
            parcels, self.buckets, lambda blocks: func(*_unpack(blocks)[1:]), schema
        )

    def _spans(self) -> list[int]:
        spans = [1]
        while spans[0] * self.fan_out < self.buckets:
            spans.insert(0, spans[0] * self.fan_out)
        return spans


def _pack(span: int, bucket_ids: np.ndarray, fields: Sequence[np.ndarray]) -> pa.Table:
    span_offsets = bucket_ids % span
    targets = (
        bucket_ids - span_offsets + sum(int(field.sum()) for field in fields) % span
    )
    order = np.sort(targets << 32 | np.arange(len(targets))) & 0xFFFFFFFF
    min_values, columns = [], []
    for field in (span_offsets, *fields):
        min_value, max_value = (
            (int(field.min()), int(field.max())) if len(field) else (0, 0)
        )
        width = ((max_value - min_value).bit_length() + 7) // 8
        min_values.append(min_value)
        columns.append(
            (field[order] - min_value)
            .astype("<i8")
            .view(np.uint8)
            .reshape(-1, 8)[:, :width]
        )
    records = np.hstack(columns)
    targets = targets[order]
    block_offsets = np.append(np.flatnonzero(run_start_mask(targets)), len(targets))
    widths = [column.shape[1] for column in columns]
    repeat_idx = np.zeros_like(block_offsets[1:])
    return pa.table(
        {
            "bucket": targets[block_offsets[:-1]].astype(np.int32),
            "size": np.diff(block_offsets),
            "lows": pa.array([min_values], pa.list_(pa.int64())).take(repeat_idx),
            "widths": pa.array([widths], pa.list_(pa.int8())).take(repeat_idx),
            "records": binary_array(records.ravel(), block_offsets * sum(widths)),
        }
    )


def _unpack(parcels: pa.Table) -> list[np.ndarray]:
    sizes = parcels["size"].to_numpy()
    min_values, widths = (
        parcels[name].combine_chunks().flatten().to_numpy().reshape(len(parcels), -1)
        for name in ("lows", "widths")
    )
    int64_view = sliding_8_byte_view(
        byte_view(parcels["records"].combine_chunks())[0], "<i8"
    )
    byte_offsets = lengths_to_offsets(np.repeat(widths.sum(axis=1), sizes))[:-1]
    fields = []
    for min_value, width in zip(min_values.T, widths.T):
        fields.append(np.repeat(min_value, sizes))
        if width.any():
            fields[-1] += int64_view[byte_offsets] & np.repeat(_MASKS[width], sizes)
            byte_offsets += np.repeat(width, sizes)
    return fields


def _repack(span: int, finer: int, parcels: pa.Table) -> pa.Table:
    span_offsets, *fields = _unpack(parcels)
    return _pack(
        finer, parcels["bucket"][0].as_py() // span * span + span_offsets, fields
    )
