"""Minimizer-based suffix sampling that assigns identical byte windows to the same bucket.

A window's *anchor* is the position of its minimizer, the short n-gram with the smallest hash. It
depends only on the window's bytes, so identical windows have the same *lead*, the anchor's offset
from the window start. Adjacent windows usually share an anchor and are grouped into a *span*, which
is emitted as a single row.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from xxhash import xxh3_64_intdigest

from streamgauge.llm.arrays import concat_ranges, run_start_mask

_MAX_NGRAM_BYTES = 32
_SPLIT_FACTOR = 8
_WINDOW_BATCH_SIZE = 1 << 16
_HASH_MULTIPLIER = 0x9E3779B5


class AnchoredSpan(NamedTuple):
    """Byte range ``[start, end)`` whose windows share an ``anchor`` and a bucketing ``key``."""

    key: int
    start: int
    end: int
    anchor: int


@dataclass(frozen=True)
class AnchorScheme:
    """Assigns anchors and bucketing keys to windows of ``length`` bytes."""

    length: int

    @property
    def gram(self) -> int:
        """Size in bytes of the n-gram shared by all of an anchor's windows; a power of two."""
        return min(_MAX_NGRAM_BYTES, 1 << max(self.length.bit_length() - 2, 0))

    @property
    def leads(self) -> int:
        """Number of possible anchor offsets within a window."""
        return self.length - self.gram + 1

    @property
    def steps(self) -> list[int]:
        """Anchor offsets per key at each level of hot key splitting, from all down to one."""
        steps = [1]
        while steps[0] < self.leads:
            steps.insert(0, steps[0] * _SPLIT_FACTOR)
        return steps

    def stretches(
        self, raw_bytes: bytes, bounds: np.ndarray, hot_keys: np.ndarray
    ) -> Iterator[AnchoredSpan]:
        """Yield spans that cover each window of the texts delimited by ``bounds`` exactly once.

        The key is a hash of the bytes common to all windows in a range of anchor offsets. If it is
        in ``hot_keys``, which must be sorted, the range is narrowed so that the key includes more
        context and occurrences of a frequent phrase are spread across different keys.
        """
        data = np.frombuffer(raw_bytes, np.uint8)
        breaks = np.union1d(bounds, bounds - self.length + 1)
        for batch_start in range(0, len(data) - self.length + 1, _WINDOW_BATCH_SIZE):
            anchors = self._anchors(
                data[batch_start : batch_start + _WINDOW_BATCH_SIZE + self.length - 1]
            )
            is_run_start = run_start_mask(anchors)
            is_run_start[
                breaks[
                    slice(
                        *np.searchsorted(
                            breaks, [batch_start, batch_start + len(is_run_start)]
                        )
                    )
                ]
                - batch_start
            ] = True
            run_starts = np.flatnonzero(is_run_start)
            runs = batch_start + np.stack(
                [
                    run_starts,
                    np.append(run_starts[1:], len(is_run_start)) - 1,
                    anchors[run_starts],
                ]
            )
            in_one_text = (
                runs[1] + self.length
                <= bounds[np.searchsorted(bounds, runs[0], "right")]
            )
            yield from self._keyed(raw_bytes, *runs[:, in_one_text], hot_keys)

    def _anchors(self, data: np.ndarray) -> np.ndarray:
        """Return each window's anchor, computing n-gram hashes and sliding minima by doubling."""
        hashes, width = data.astype(np.uint32), 1
        while width < self.gram:
            hashes = (
                hashes[:-width] * np.uint32(pow(_HASH_MULTIPLIER, width, 1 << 32))
                + hashes[width:]
            )
            width *= 2
        index_hash_pairs = np.empty((len(hashes), 2), "<u4")
        index_hash_pairs[:, 0], index_hash_pairs[:, 1] = np.arange(
            len(hashes)
        ), hashes * np.uint32(_HASH_MULTIPLIER)
        minima = index_hash_pairs.view("<i8").ravel()
        width = 1
        while width < self.leads:
            shift = min(width, self.leads - width)
            minima = np.minimum(minima[:-shift], minima[shift:])
            width += shift
        return minima & 0xFFFFFFFF

    def _keyed(
        self,
        raw_bytes: bytes,
        first_start: np.ndarray,
        last_start: np.ndarray,
        anchors: np.ndarray,
        hot_keys: np.ndarray,
    ) -> Iterator[AnchoredSpan]:
        for step in self.steps:
            min_lead_group = (anchors - last_start) // step
            group_counts = (anchors - first_start) // step - min_lead_group + 1
            first_start, last_start, anchors = (
                np.repeat(field, group_counts)
                for field in (first_start, last_start, anchors)
            )
            min_lead = concat_ranges(min_lead_group, group_counts) * step
            max_start = anchors - min_lead
            min_start = anchors - np.minimum(min_lead + step, self.leads) + 1
            first_start, last_start = np.maximum(first_start, min_start), np.minimum(
                last_start, max_start
            )

            shared_ranges = zip(
                max_start.tolist(),
                (min_start + self.length).tolist(),
                min_lead.tolist(),
            )
            hashes = (
                xxh3_64_intdigest(raw_bytes[start:end], lead) >> 1
                for start, end, lead in shared_ranges
            )
            keys = np.fromiter(hashes, np.int64, len(first_start))
            is_hot = np.searchsorted(hot_keys, keys, "right") > np.searchsorted(
                hot_keys, keys
            )
            needs_split = is_hot & (step > 1)
            final_spans = np.column_stack(
                [keys, first_start, last_start + self.length, anchors]
            )[~needs_split]
            yield from map(AnchoredSpan._make, final_spans.tolist())
            if not needs_split.any():
                return
            first_start, last_start, anchors = (
                first_start[needs_split],
                last_start[needs_split],
                anchors[needs_split],
            )
