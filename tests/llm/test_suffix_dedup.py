"""Tests for deep-shallow suffix sorting and byte-level substring deduplication."""

from __future__ import annotations

import os
import random
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from streamgauge.llm.arrays import lengths_to_offsets
from streamgauge.llm.corpus import Corpus
from streamgauge.llm.deep_shallow import blind_sort, sort_suffixes
from streamgauge.llm.stretches import AnchorScheme
from streamgauge.llm.suffix_dedup import estimate_hot_keys, remove_repeated_bytes
from tests.llm import plain
from tests.llm.samples import (
    create_documents_df,
    to_comparable_rows,
    edge_case_documents,
    prose,
)

BYTE_FRAGMENTS = [b"\0", b"\xff", b"ab" * 20, b"a" * 30]
repetitive_bytes = st.lists(st.sampled_from(BYTE_FRAGMENTS), max_size=9).map(b"".join)


def common_prefix_lengths(strings):
    return [len(os.path.commonprefix(pair)) for pair in pairwise(strings)]


@settings(deadline=None)
@given(repetitive_bytes)
def test_sort_suffixes_returns_suffix_and_lcp_arrays(text):
    starts = np.arange(len(text))
    ends = np.full(len(text), len(text))

    suffix_array, lcp = sort_suffixes(np.frombuffer(text, np.uint8), starts, ends)

    suffixes = sorted(text[start:] for start in starts)
    assert [text[start:] for start in suffix_array] == suffixes
    assert lcp[1:].tolist() == common_prefix_lengths(suffixes)


@settings(deadline=None)
@given(st.lists(repetitive_bytes, min_size=1))
def test_blind_sort_handles_duplicates_and_prefixes(strings):
    order, lcp = blind_sort(strings)

    assert [strings[i] for i in order] == sorted(strings)
    assert lcp == common_prefix_lengths(sorted(strings))


def assert_matches_reference(spark, rows, min_length, **options):
    actual = remove_repeated_bytes(
        create_documents_df(spark, rows), min_length, **options
    ).collect()
    texts = [(row.text or "").encode() for row in actual]

    assert to_comparable_rows(
        (row.doc_id, row.text) for row in actual
    ) == to_comparable_rows(rows)
    for row, text, removed_positions in zip(
        actual, texts, plain.find_repeated_byte_positions(texts, min_length)
    ):
        assert (row.n_bytes, row.n_removed) == (len(text), len(removed_positions))
        assert row.removed == plain.to_intervals(removed_positions)
        assert row.kept_bytes == bytes(
            byte for i, byte in enumerate(text) if i not in removed_positions
        )


def test_edge_case_documents_match_reference(spark, nothing_fits_broadcast):
    assert_matches_reference(spark, edge_case_documents(), 400)


@pytest.mark.parametrize("length", [1, 12])
def test_random_text_over_two_letter_alphabet_matches_reference(spark, length):
    rng = random.Random(length)
    rows = [
        (doc_id, "".join(rng.choices("ab", k=rng.randrange(60))))
        for doc_id in range(50)
    ]

    assert_matches_reference(spark, [*rows, (50, "é")], length)


def test_match_requires_min_length_and_cannot_span_documents(spark):
    text = prose(1, 400).encode("ascii", "ignore").decode()
    split_match_rows = [(4, text[1000:1200]), (5, text[1200:1400])]
    rows = [
        (1, text),
        (2, f"<{text[:400]}>"),
        (3, f"<{text[500:899]}>"),
        *split_match_rows,
    ]

    actual = (
        remove_repeated_bytes(create_documents_df(spark, rows))
        .select("doc_id", "n_removed")
        .collect()
    )

    assert dict(actual) == {1: 400, 2: 400, 3: 0, 4: 0, 5: 0}


def test_splits_hot_keys_without_losing_matches(spark):
    phrase = prose(0, 11)[:60]
    anchor_scheme = AnchorScheme(70)
    rows = [
        (doc_id, f"{prose(doc_id, 8)} {phrase} {prose(-doc_id, 8)[::-1]}")
        for doc_id in range(1, 1500)
    ]
    texts = [text.encode() for _, text in rows]

    def get_max_spans_per_key(keys_to_split):
        data = b"".join(texts)
        offsets = lengths_to_offsets(np.array(list(map(len, texts))))
        spans = anchor_scheme.stretches(data, offsets, keys_to_split)
        key_by_content = {data[span.start : span.end]: span.key for span in spans}
        return max(Counter(key_by_content.values()).values())

    hot_keys = estimate_hot_keys(
        Corpus.of(create_documents_df(spark, rows)), anchor_scheme, buckets=1000
    )

    assert get_max_spans_per_key(hot_keys[:0]) > 1000
    assert get_max_spans_per_key(hot_keys) < 250
    assert_matches_reference(spark, rows, anchor_scheme.length, bucket_bytes=3000)


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_handles_empty_input_and_null_text(spark, rows):
    assert_matches_reference(spark, rows, 400)
