"""Test top-k search with block pruning against a brute-force reference."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from streamgauge.llm.block_max import Blocks, quantize, search_blocks, top_k
from tests.llm.samples import table

VECTOR_SCHEMA = "vec_id long, weights array<long>, score string, shard string"


def brute_force_top_k(queries, rows, k):
    def clamped_dot(left, right):
        return max(-(2**63), min(2**63 - 1, sum(a * b for a, b in zip(left, right))))

    for query_id, query in queries:
        scored = sorted(
            (-clamped_dot(query, vec), row_id)
            for row_id, vec in rows
            if row_id != query_id
        )
        for rank, (score, vec_id) in enumerate(scored[:k], 1):
            yield query_id, rank, vec_id, -score


@pytest.mark.parametrize("greatest", [1, 10**6, 2**62])
def test_top_k_handles_ties_duplicates_and_mixed_lengths_across_shards(spark, greatest):
    rng = random.Random(greatest)
    rows = [
        (
            vec_id,
            tuple(
                rng.randint(-greatest, greatest)
                for _ in range(rng.choice([0, 3, 5, 5, 5]))
            ),
        )
        for vec_id in range(-50, 150)
    ]
    rows += [rows[50], rows[51], (10, (1, -1, 1, -1, 1, 1))]
    queries = [row for row in rows if row[0] % 10 == 0]
    sizes = {"block_rows": 4, "shard_rows": 70, "batch_queries": 2}

    actual = top_k(
        table(spark, queries, VECTOR_SCHEMA),
        table(spark, rows, VECTOR_SCHEMA),
        5,
        **sizes,
    ).collect()

    assert sorted(actual) == sorted(brute_force_top_k(set(queries), rows, 5))


def test_prunes_blocks_below_kth_score():
    rng = np.random.default_rng(0)
    vectors = rng.integers(-100, 100, (200, 1, 16)) + rng.integers(-5, 5, (200, 8, 16))
    ids = np.arange(1600).reshape(200, 8)
    blocks = Blocks(ids, ids >= 0, vectors, vectors.max(axis=1), vectors.min(axis=1))
    rows = list(enumerate(vectors.reshape(-1, 16).tolist()))

    hits = search_blocks(ids[:10, 0], vectors[:10, 0], blocks, k=5)

    assert hits.blocks_scored < 0.05 * 10 * 200
    assert hits.vec_id.tolist() == [
        hit[2] for hit in brute_force_top_k(rows[:80:8], rows, 5)
    ]


def test_drops_invalid_vectors_and_returns_fewer_than_k_hits(spark):
    invalid_rows = [
        (2, None),
        (3, [None, 1.0]),
        (4, [math.nan]),
        (5, [-math.inf]),
        (None, [1.0]),
    ]
    rows = [(0, [0.5, -0.001]), (1, [1.0, 2.0]), *invalid_rows]
    vectors = quantize(table(spark, rows, "vec_id long, embedding array<float>"))

    assert vectors.collect() == [(0, [128, -1]), (1, [256, 512])]
    assert top_k(vectors.filter("vec_id = 0"), vectors, 5).collect() == [
        (0, 1, 1, 128 * 256 - 512)
    ]


def test_top_k_returns_no_hits_when_either_input_is_empty(spark):
    df = table(spark, [(1, [1])], VECTOR_SCHEMA)
    empty_df = table(spark, [], VECTOR_SCHEMA)

    assert top_k(df, empty_df, 5).collect() == top_k(empty_df, df, 5).collect() == []
