"""Substring deduplication using Rabin-Karp hashes of word windows, keeping the first occurrence.

1. Compute two rolling hashes for every window: one selects its bucket, and the other is its 64-bit
   fingerprint within that bucket. The bucket count scales with the corpus, so the collision
   probability per window stays near 1e-13 at any size.
2. Deduplicate windows within each input slice and then per bucket, so even a passage that appears
   in every document is sent to its bucket only once per slice. The buckets are filled in several
   passes over the texts, and each pass frees its shuffle files before the next one starts.
3. Group all but the first occurrence by document and merge them into maximal intervals.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import ExitStack
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from streamgauge.llm.arrays import (
    byte_view,
    flatten_intervals,
    to_interval_lists,
    is_repeated,
    lengths_to_offsets,
    sequence_indices,
    concat_ranges,
    run_start_mask,
    remove_intervals,
)
from streamgauge.llm.corpus import INTERVALS_SCHEMA, Corpus, sanitized_text
from streamgauge.llm.parcels import SHUFFLE_BLOCK_SCHEMA, ShuffleRouter
from streamgauge.llm.tasks import (
    bucket_count,
    shuffle_cleanup,
    settle,
    make_text_udf,
    text_slices,
)
from streamgauge.llm.words import Words, xxh64
from streamgauge.sources.tables import union_all
from streamgauge.sources.workspace import temporary_table

# Both bases are odd, so they are invertible modulo 2 ** 64.
_IDENTITY_HASH_BASE = 0x9E3779B97F4A7C15
_BUCKET_HASH_BASE = 0xD1342543DE82EF95

# Window records are about 3x the size of the text, so each pass shuffles roughly the input size.
_PASSES = 3

_REMOVALS_SCHEMA = f"id long, variant long, removed {INTERVALS_SCHEMA}"
_RESULT_SCHEMA = (
    f"n_words long, n_removed long, removed {INTERVALS_SCHEMA}, kept_text string"
)


def remove_repeated_windows(
    docs: DataFrame,
    window: int = 20,
    *,
    bucket_bytes: int = 4 << 20,
    fan_out: int = 1 << 14,
) -> DataFrame:
    """Remove every word covered by a sequence of ``window`` words that also occurs earlier.

    An earlier occurrence is in a document with a smaller ``doc_id``, or starts at a lower offset in
    the same one. Adds ``n_words``, ``n_removed``, ``removed`` (maximal half-open intervals of word
    indices) and ``kept_text``, which preserves all whitespace except that following a removed word.

    Null text is treated as empty, and texts with fewer than ``window`` words are unchanged. Null
    ids sort last. Duplicate rows all get the same result, since none precedes the others, and
    different texts with the same id are ordered by checksum. A task holds the windows for about
    ``bucket_bytes`` of text at a time, or for a single text if that is larger. Other columns are
    preserved unless an output column has the same name. Empty input produces empty output.
    """
    if window < 1 or fan_out < 2:
        raise ValueError("window must be at least 1, and fan_out at least 2")
    spark, corpus = docs.sparkSession, Corpus.of(docs)
    route = ShuffleRouter(bucket_count(spark, corpus.text_bytes, bucket_bytes), fan_out)
    passes = _PASSES if corpus.text_bytes > bucket_bytes else 1
    pass_route = ShuffleRouter(
        bucket_count(spark, corpus.text_bytes, bucket_bytes * passes), fan_out
    )

    def find_duplicates_for_pass(turn: int) -> DataFrame:
        emit_records = partial(_emit_window_records, pass_route, window, turn, passes)
        windows_df = corpus.texts().mapInArrow(emit_records, SHUFFLE_BLOCK_SCHEMA)
        return pass_route.deliver(
            windows_df, partial(_pack_duplicate_windows, route), SHUFFLE_BLOCK_SCHEMA
        )

    with shuffle_cleanup(spark), ExitStack() as stack:
        duplicate_dfs = [
            stack.enter_context(temporary_table(find_duplicates_for_pass(pass_index)))
            for pass_index in range(passes)
        ]
        merge = partial(_merge_windows, window)
        removals_df = settle(
            route.deliver(union_all(duplicate_dfs), merge, _REMOVALS_SCHEMA)
        )
    removal_udf = make_text_udf(spark, _remove_word_intervals, _RESULT_SCHEMA)
    return corpus.with_findings(
        removals_df, lambda removals: removal_udf(sanitized_text(), removals["removed"])
    )


def rolling_hashes(
    values: np.ndarray, starts: np.ndarray, window: int, base: int
) -> np.ndarray:
    """Compute ``sum(values[start + i] * base ** i for i in range(window))`` modulo 2 ** 64.

    Each hash is derived from two prefix sums, so the cost is independent of the window size.
    """
    powers, inverse_powers = (
        np.cumprod(np.full(len(values), factor, np.uint64))
        for factor in (base, pow(base, -1, 1 << 64))
    )
    prefix_sums = np.append(np.uint64(0), np.cumsum(values * powers))
    return (prefix_sums[starts + window] - prefix_sums[starts]) * inverse_powers[starts]


def _emit_window_records(
    route: ShuffleRouter,
    window: int,
    turn: int,
    passes: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield packed (known duplicate flag, hash, id, variant, start) records for pass ``turn``."""
    for docs in (
        batch[row_slice]
        for batch in batches
        for row_slice in text_slices(batch["text"])
    ):
        words = Words.of(docs["text"])
        vocabulary, word_ids = words.distinct()
        word_hashes = xxh64(vocabulary)[word_ids]
        window_counts = np.maximum(words.counts - window + 1, 0)
        doc_indices, starts = sequence_indices(window_counts), concat_ranges(
            0, window_counts
        )
        positions = words.offsets[doc_indices] + starts
        bucket_hashes = _high_bits(
            rolling_hashes(word_hashes, positions, window, _BUCKET_HASH_BASE)
        )
        selected = np.flatnonzero(bucket_hashes % passes == turn)
        doc_indices, starts, positions, bucket_hashes = (
            field[selected] for field in (doc_indices, starts, positions, bucket_hashes)
        )
        hashes = rolling_hashes(
            word_hashes, positions, window, _IDENTITY_HASH_BASE
        ).view(np.int64)
        locations = (
            docs["id"].to_numpy()[doc_indices],
            docs["variant"].to_numpy()[doc_indices],
            starts,
        )
        is_first, is_duplicate = _mark_first_and_duplicate_windows(hashes, *locations)

        bucket_ids = bucket_hashes[is_first] // passes % route.buckets
        fields = (field[is_first] for field in (hashes, *locations))
        yield from route.pack(
            bucket_ids, np.zeros_like(bucket_ids), *fields
        ).to_batches()

        duplicates = [field[is_duplicate] for field in locations]
        bucket_ids = _document_bucket(route, *duplicates[:2])
        duplicate_flags = np.ones_like(bucket_ids)
        placeholder_hashes = np.zeros_like(bucket_ids)
        yield from route.pack(
            bucket_ids, duplicate_flags, placeholder_hashes, *duplicates
        ).to_batches()


def _pack_duplicate_windows(
    route: ShuffleRouter, settled: np.ndarray, hashes: np.ndarray, *place: np.ndarray
) -> pa.Table:
    is_duplicate = settled == 1
    candidates = np.flatnonzero(settled == 0)
    _, is_duplicate[candidates] = _mark_first_and_duplicate_windows(
        *(field[candidates] for field in (hashes, *place))
    )
    duplicates = [field[is_duplicate] for field in place]
    return route.pack(_document_bucket(route, *duplicates[:2]), *duplicates)


def _mark_first_and_duplicate_windows(
    hashes: np.ndarray, *place: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return masks of each hash's first and later occurrences, marking each location only once."""
    repeated_indices = np.flatnonzero(is_repeated(hashes))
    order = repeated_indices[
        np.lexsort([field[repeated_indices] for field in (*reversed(place), hashes)])
    ]
    is_first = np.ones(len(hashes), bool)
    is_duplicate = np.zeros(len(hashes), bool)
    is_first[order] = run_start_mask(hashes[order])
    is_duplicate[order] = (
        run_start_mask(*(field[order] for field in place)) & ~is_first[order]
    )
    return is_first, is_duplicate


def _high_bits(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(24)).view(np.int64)


def _document_bucket(
    route: ShuffleRouter, ids: np.ndarray, variants: np.ndarray
) -> np.ndarray:
    return (
        _high_bits((ids ^ variants).view(np.uint64) * np.uint64(_IDENTITY_HASH_BASE))
        % route.buckets
    )


def _merge_windows(window: int, *place: np.ndarray) -> pa.Table:
    order = np.lexsort(place[::-1])
    ids, variants, starts = (field[order] for field in place)
    is_new_doc = run_start_mask(ids, variants)
    is_interval_start = is_new_doc | (np.diff(starts, prepend=0) > window)
    is_interval_end = np.roll(is_interval_start, -1)
    offsets = np.append(
        np.flatnonzero(is_new_doc[is_interval_start]), is_interval_start.sum()
    )
    removed = to_interval_lists(
        offsets, starts[is_interval_start], starts[is_interval_end] + window
    )
    return pa.table(
        {"id": ids[is_new_doc], "variant": variants[is_new_doc], "removed": removed}
    )


def _remove_word_intervals(texts: pa.Array, removed: pa.Array) -> pa.Array:
    words, (data, bounds) = Words.of(texts), byte_view(texts)
    starts, ends = flatten_intervals(removed, words.offsets)
    offsets = np.searchsorted(starts, words.offsets)
    doc_indices = sequence_indices(np.diff(offsets))
    byte_ends = np.minimum(
        np.append(words.starts, len(data))[ends], bounds[doc_indices + 1]
    )
    kept_bytes = remove_intervals(data, bounds, words.starts[starts], byte_ends)
    fields = {
        "n_words": words.counts,
        "n_removed": np.diff(lengths_to_offsets(ends - starts)[offsets]),
        "removed": to_interval_lists(
            offsets,
            starts - words.offsets[doc_indices],
            ends - words.offsets[doc_indices],
        ),
        "kept_text": kept_bytes.cast("string"),
    }
    return pa.StructArray.from_arrays(fields.values(), list(fields))
