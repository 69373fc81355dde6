"""Exact deduplication of long byte substrings using a sparse suffix array per bucket.

Only suffixes starting at anchors are sorted (see :mod:`.stretches`), which still finds every match.
Spark partitions them into buckets along with their surrounding bytes. Each bucket runs a
deep-shallow suffix sort forwards and backwards. A window is a duplicate if and only if its bytes on
both sides of the anchor match those at another anchor, as shown by the two longest common prefix
(LCP) arrays. Hashes are only used for bucketing; all matches are found by comparing bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, struct

from streamgauge.llm.arrays import (
    byte_view,
    flatten_intervals,
    to_interval_lists,
    is_repeated,
    merge_intervals,
    lengths_to_offsets,
    run_start_mask,
    remove_intervals,
)
from streamgauge.llm.corpus import INTERVALS_SCHEMA, Corpus, sanitized_text
from streamgauge.llm.deep_shallow import sort_suffixes
from streamgauge.llm.stretches import AnchorScheme, AnchoredSpan
from streamgauge.llm.tasks import (
    bucket_count,
    apply_by_bucket,
    settle,
    make_text_udf,
    text_slices,
)

# A hot key has at least this fraction of all spans, which bounds the size of the broadcast list.
_MIN_HOT_KEY_FRACTION = 1e-6
_MIN_HOT_KEY_COUNT = 100
_SAMPLES_PER_HOT_KEY = 40

# Sentinel ``lead`` value for a known duplicate span, which is shuffled without its bytes.
_KNOWN_DUPLICATE = -1

_SPAN_SCHEMA = "id long, variant long, start long, end long"
_PACKED_SPANS_SCHEMA = (
    f"bucket int, places array<struct<{_SPAN_SCHEMA}, lead long>>, content binary"
)
_RESULT_SCHEMA = (
    f"n_bytes long, n_removed long, removed {INTERVALS_SCHEMA}, kept_bytes binary"
)


def remove_repeated_bytes(
    docs: DataFrame, min_length: int = 400, *, bucket_bytes: int = 4 << 20
) -> DataFrame:
    """Remove every byte covered by a substring of ``min_length`` bytes that also occurs elsewhere.

    All occurrences are removed, including overlapping ones within a document. Matches never cross
    document boundaries. Adds ``n_bytes``, ``n_removed``, ``removed`` (maximal half-open intervals
    of UTF-8 bytes) and ``kept_bytes``, which is binary because a removal can split a character.

    Null text is treated as empty, and texts shorter than ``min_length`` are unchanged. Matching
    ignores ids, so they may be null or non-unique, and duplicate rows match each other. A task
    holds the suffixes for about ``bucket_bytes`` of text at a time, or for a single text if that is
    larger. Other columns are preserved unless an output column has the same name. Empty input
    produces empty output.
    """
    if min_length < 1:
        raise ValueError("min_length must be at least 1")
    spark = docs.sparkSession
    corpus = Corpus.of(docs)
    anchoring = AnchorScheme(min_length)
    buckets = bucket_count(spark, corpus.text_bytes, bucket_bytes)
    hot_keys = spark.sparkContext.broadcast(
        estimate_hot_keys(corpus, anchoring, buckets)
    )
    packed_spans_df = corpus.texts().mapInArrow(
        partial(_pack_spans, anchoring, hot_keys, buckets), _PACKED_SPANS_SCHEMA
    )
    removals_df = (
        apply_by_bucket(
            packed_spans_df,
            buckets,
            partial(_find_repeated_intervals, anchoring),
            _SPAN_SCHEMA,
        )
        .groupBy("id", "variant")
        .agg(collect_set(struct("start", "end")).alias("parts"))
    )
    removal_udf = make_text_udf(spark, _remove_byte_intervals, _RESULT_SCHEMA)
    return corpus.with_findings(
        settle(removals_df),
        lambda removals: removal_udf(sanitized_text(), removals["parts"]),
    )


def estimate_hot_keys(
    corpus: Corpus, anchoring: AnchorScheme, buckets: int
) -> np.ndarray:
    """Return keys frequent enough to fill a bucket, including subkeys still hot after splitting.

    Frequencies are estimated from a sample. Missing a hot key causes skew but never loses a match.
    """
    expected_spans = 2 * corpus.text_bytes / anchoring.leads
    hot_key_threshold = max(
        expected_spans / buckets,
        expected_spans * _MIN_HOT_KEY_FRACTION,
        _MIN_HOT_KEY_COUNT,
    )
    sample_df = corpus.texts(share=_SAMPLES_PER_HOT_KEY / hot_key_threshold)
    hot_keys = np.empty(0, np.int64)
    for _ in anchoring.steps[1:]:
        emit_keys = partial(
            _keys, anchoring, sample_df.sparkSession.sparkContext.broadcast(hot_keys)
        )
        key_counts_df = (
            sample_df.mapInArrow(emit_keys, "key long").groupBy("key").count()
        )
        new_hot_keys = (
            key_counts_df.filter(col("count") >= _SAMPLES_PER_HOT_KEY)
            .toArrow()["key"]
            .to_numpy()
        )
        if not len(new_hot_keys):
            break
        hot_keys = np.union1d(hot_keys, new_hot_keys)
    return hot_keys


def _deduplicate_spans(
    anchoring: AnchorScheme, crowded: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple[pa.RecordBatch, dict[bytes, AnchoredSpan], np.ndarray]]:
    """Yield the documents, distinct spans and duplicate span bounds for each input slice."""
    for docs in (
        batch[row_slice]
        for batch in batches
        for row_slice in text_slices(batch["text"])
    ):
        data, bounds = byte_view(docs["text"])
        raw_bytes = data.tobytes()
        first_occurrences = set()
        duplicates = []
        distinct_spans: dict[bytes, AnchoredSpan] = {}
        for span in anchoring.stretches(raw_bytes, bounds, crowded.value):
            first_span = distinct_spans.setdefault(
                raw_bytes[span.start : span.end], span
            )
            if first_span is span:
                continue
            first_occurrences.add((first_span.start, first_span.end))
            # Periodic text produces one span per period, so merge overlapping spans incrementally.
            if (
                duplicates
                and duplicates[-1][0] <= span.start < duplicates[-1][1] <= span.end
            ):
                duplicates[-1][1] = span.end
            else:
                duplicates.append([span.start, span.end])
        yield docs, distinct_spans, np.array(
            [*first_occurrences, *duplicates], np.int64
        ).reshape(-1, 2).T


def _keys(
    anchoring: AnchorScheme, crowded: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for _, distinct_spans, _ in _deduplicate_spans(anchoring, crowded, batches):
        yield pa.record_batch(
            {"key": np.array([span.key for span in distinct_spans.values()], np.int64)}
        )


def _pack_spans(
    anchoring: AnchorScheme,
    crowded: Broadcast,
    buckets: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Emit one row per slice and bucket, compressed because spans total about 3x the text size."""
    compress = zstandard.ZstdCompressor(level=1).compress
    for docs, distinct_spans, duplicates in _deduplicate_spans(
        anchoring, crowded, batches
    ):
        _, bounds = byte_view(docs["text"])
        known_duplicates = zip(*_merge_intervals_within_bounds(bounds, *duplicates))
        records = [
            *distinct_spans.items(),
            *(
                (b"", AnchoredSpan(a, a, b, a + _KNOWN_DUPLICATE))
                for a, b in known_duplicates
            ),
        ]
        if not records:
            continue
        contents, spans = zip(
            *sorted(records, key=lambda record: record[1].key % buckets)
        )
        keys, starts, ends, anchors = map(np.array, zip(*spans))
        doc_indices = np.searchsorted(bounds, starts, "right") - 1
        fields = {name: docs[name].take(doc_indices) for name in ("id", "variant")}
        fields |= {
            "start": starts - bounds[doc_indices],
            "end": ends - bounds[doc_indices],
            "lead": anchors - starts,
        }

        bucket_ids = (keys % buckets).astype(np.int32)
        bucket_offsets = np.append(
            np.flatnonzero(run_start_mask(bucket_ids)), len(bucket_ids)
        ).astype(np.int32)
        yield pa.record_batch(
            {
                "bucket": bucket_ids[bucket_offsets[:-1]],
                "places": pa.ListArray.from_arrays(
                    bucket_offsets, pa.record_batch(fields).to_struct_array()
                ),
                "content": [
                    compress(b"".join(contents[a:b]))
                    for a, b in pairwise(bucket_offsets)
                ],
            }
        )


def _merge_intervals_within_bounds(
    bounds: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge intervals per document, using a temporary one-byte gap to keep documents separate."""
    doc_indices = np.searchsorted(bounds, starts, "right") - 1
    starts, ends = merge_intervals(starts + doc_indices, ends + doc_indices)
    doc_indices = np.searchsorted(bounds + np.arange(len(bounds)), starts, "right") - 1
    return starts - doc_indices, ends - doc_indices


def _find_repeated_intervals(anchoring: AnchorScheme, bucket: pa.Table) -> pa.Table:
    """Return the interval covered by each span's duplicate windows, which overlap at its anchor."""
    spans = pa.Table.from_struct_array(bucket["places"].combine_chunks().flatten())
    known_duplicates = spans.filter(pc.field("lead") == _KNOWN_DUPLICATE).drop_columns(
        "lead"
    )
    spans = spans.filter(pc.field("lead") != _KNOWN_DUPLICATE)
    if len(spans) < 2:
        return known_duplicates
    contents = map(
        zstandard.ZstdDecompressor().decompress, bucket["content"].to_pylist()
    )
    data = np.frombuffer(b"".join(contents), np.uint8)
    starts, ends, leads = (spans[name].to_numpy() for name in ("start", "end", "lead"))
    bounds = lengths_to_offsets(ends - starts)
    span_indices, min_lead, max_lead = _find_repeated_offset_ranges(
        anchoring, data, bounds, bounds[:-1] + leads
    )
    anchors = (starts + leads)[span_indices]
    doc_keys = {name: spans[name].take(span_indices) for name in ("id", "variant")}
    intervals = pa.table(
        {
            **doc_keys,
            "start": anchors - max_lead,
            "end": anchors - min_lead + anchoring.length,
        }
    )
    return pa.concat_tables([known_duplicates, intervals])


def _find_repeated_offset_ranges(
    anchoring: AnchorScheme, data: np.ndarray, bounds: np.ndarray, anchors: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return indices of spans with duplicate windows, and those windows' min/max anchor offsets."""
    order, forward_lcp = sort_suffixes(data, anchors, bounds[1:])
    same_ngram = forward_lcp >= anchoring.gram
    has_match = same_ngram | np.roll(same_ngram, -1)
    order = order[has_match]
    forward_lcp = forward_lcp[has_match]
    reversed_ranges = (
        len(data) - (anchors[order] + anchoring.gram),
        len(data) - bounds[order],
    )
    backward_order, backward_lcp = sort_suffixes(data[::-1].copy(), *reversed_ranges)
    backward_rank = np.argsort(backward_order)

    min_lead = np.full(len(order), -1)
    max_lead = np.full(len(order), -1)
    for lead in range(anchoring.leads if len(order) else 0):
        forward_groups = np.cumsum(forward_lcp < anchoring.length - lead)
        backward_groups = np.cumsum(backward_lcp < anchoring.gram + lead)[backward_rank]
        is_duplicate = is_repeated(forward_groups << 32 | backward_groups)
        min_lead[is_duplicate & (min_lead < 0)] = lead
        max_lead[is_duplicate] = lead
    return order[max_lead >= 0], min_lead[max_lead >= 0], max_lead[max_lead >= 0]


def _remove_byte_intervals(texts: pa.Array, parts: pa.Array) -> pa.Array:
    data, bounds = byte_view(texts)
    starts, ends = _merge_intervals_within_bounds(
        bounds, *flatten_intervals(parts, bounds)
    )
    offsets = np.searchsorted(starts, bounds)
    doc_starts = np.repeat(bounds[:-1], np.diff(offsets))
    fields = {
        "n_bytes": np.diff(bounds),
        "n_removed": np.diff(lengths_to_offsets(ends - starts)[offsets]),
        "removed": to_interval_lists(offsets, starts - doc_starts, ends - doc_starts),
        "kept_bytes": remove_intervals(data, bounds, starts, ends),
    }
    return pa.StructArray.from_arrays(fields.values(), list(fields))
