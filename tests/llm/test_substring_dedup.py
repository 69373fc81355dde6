"""Tests for word-window deduplication, which keeps the first occurrence."""

from __future__ import annotations

import random

import numpy as np
import pytest

from streamgauge.llm.substring_dedup import remove_repeated_windows, rolling_hashes
from tests.llm import plain
from tests.llm.samples import (
    create_documents_df,
    to_comparable_rows,
    edge_case_documents,
)
from tests.support.metrics import task_metrics


def assert_matches_reference(spark, rows, window, **options):
    actual = remove_repeated_windows(
        create_documents_df(spark, rows), window, **options
    ).collect()
    expected = plain.find_repeated_word_positions(rows, window)

    assert to_comparable_rows(
        (row.doc_id, row.text) for row in actual
    ) == to_comparable_rows(rows)
    for row in actual:
        words, removed_positions = plain.words(row.text), expected[row.doc_id, row.text]
        assert (row.n_words, row.n_removed) == (len(words), len(removed_positions))
        assert row.removed == plain.to_intervals(removed_positions)
        assert plain.words(row.kept_text) == [
            word for i, word in enumerate(words) if i not in removed_positions
        ]
        assert (row.bucket, row["a.b"]) == ("bucket", "a.b")


def test_edge_case_documents_match_reference(spark, nothing_fits_broadcast):
    assert_matches_reference(spark, edge_case_documents(), window=20)


@pytest.mark.parametrize("window", [1, 6])
def test_matches_reference_when_bucket_count_exceeds_fan_out(spark, window):
    rng = random.Random(window)
    doc_ids = rng.sample(range(-(10**12), 10**12), 80)
    rows = [
        (doc_id, " ".join(rng.choices("abc", k=rng.randrange(40))))
        for doc_id in doc_ids
    ]

    assert_matches_reference(spark, rows, window, bucket_bytes=150, fan_out=3)


def test_each_task_writes_less_than_half_of_shuffle_bytes(spark):
    rng = random.Random(0)
    rows = [(doc_id, " ".join(rng.choices("abcdefgh", k=1000))) for doc_id in range(30)]
    docs_df = create_documents_df(spark, rows).coalesce(1)

    with task_metrics(spark) as tasks:
        remove_repeated_windows(docs_df, bucket_bytes=10_000)

    shuffle_bytes = [task.shuffleWriteMetrics().bytesWritten() for task in tasks]
    assert 0 < max(shuffle_bytes) < sum(shuffle_bytes) / 2


def test_preserves_first_occurrence_and_whitespace(spark):
    docs_df = create_documents_df(
        spark, [(2, "x\ty\n\na b c d  z\n"), (1, "a b  c\nd")]
    )

    actual = (
        remove_repeated_windows(docs_df, window=3)
        .select("doc_id", "kept_text")
        .collect()
    )

    assert dict(actual) == {1: "a b  c\nd", 2: "x\ty\n\nz\n"}


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_handles_empty_input_and_null_text(spark, rows):
    assert_matches_reference(spark, rows, window=20)


def test_rolling_hashes_match_polynomial_hash_of_each_window():
    values = [2**64 - 1, 7, 2**63, 12345, 7]
    base = 2**61 + 1

    actual = rolling_hashes(np.array(values, np.uint64), np.arange(3), 3, base)

    assert actual.tolist() == [
        sum(values[start + i] * base**i for i in range(3)) % 2**64 for start in range(3)
    ]
