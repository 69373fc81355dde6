"""Exact top-k inner product search with block-max pruning.

Each dimension is treated as a term. The index splits the rows, sorted by id, into blocks, and stores
each block's forward index and per-term minimum and maximum weights. A query uses those to compute an
upper bound per block, scores the blocks in descending order of bound, and stops when a bound falls
below its kth best score.

There can be as many queries as candidates, so neither side is broadcast. Each task searches one
index shard for one batch of queries, and emits at most k rows per query.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    floor,
    forall,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    spark_partition_id,
    transform,
    xxhash64,
)

from streamgauge.llm.arrays import lengths_to_offsets, sequence_indices, concat_ranges
from streamgauge.llm.tasks import settle, ship_library

_LONG = np.iinfo(np.int64)
_WEIGHTS_PER_CHUNK = 1 << 18
_INDEX_SCHEMA = "ids array<long>, forward array<array<long>>, maxima array<long>, minima array<long>"
_HITS_SCHEMA = "query_id long, query_hash long, vec_id long, score long"


class Blocks(NamedTuple):
    """An in-memory shard, indexed by block and then row or term. ``filled`` is False for padding."""

    ids: np.ndarray
    filled: np.ndarray
    forward: np.ndarray
    maxima: np.ndarray
    minima: np.ndarray


class Hits(NamedTuple):
    """The top-k results, and the number of (query, block) pairs scored to find them."""

    query: np.ndarray
    vec_id: np.ndarray
    score: np.ndarray
    blocks_scored: int


def quantize(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """Return ``vec_id`` and each ``embedding`` as integer ``weights``, using ``floor(scale * x)``.

    Rows with a null id, a null vector or a null or non-finite component are dropped.
    """
    vector = col("embedding").cast("array<double>")
    is_finite = forall(vector, lambda x: F.abs(x) < math.inf)
    weights = transform(vector, lambda x: floor(x * scale))
    valid_df = embeddings.filter(col("vec_id").isNotNull() & is_finite)
    return valid_df.select(col("vec_id").cast("long"), weights.alias("weights"))


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    *,
    block_rows: int = 32,
    shard_rows: int = 8192,
    batch_queries: int = 2048,
) -> DataFrame:
    """Return each query's top ``k`` candidates as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs must be in the format returned by :func:`quantize`. Ties are broken by ascending id,
    and candidates with the query's own id are excluded. Shorter vectors are zero-padded, and scores
    are clamped to the int64 range. Duplicate candidate rows are ranked separately. Identical queries
    are deduplicated, while different queries that share an id are searched independently. Other
    columns are ignored, and the result is empty if either input is empty.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    ship_library(candidates.sparkSession)
    candidates = settle(candidates.select("vec_id", "weights"))
    queries = settle(queries.select("vec_id", "weights").distinct())
    num_shards = max(1, math.ceil(candidates.count() / shard_rows))
    num_batches = max(1, math.ceil(queries.count() / batch_queries))

    # Add the row position to the partition key to avoid skew from heavily duplicated ids.
    numbered_df = candidates.withColumn("place", monotonically_increasing_id())
    sorted_df = numbered_df.repartitionByRange(
        num_shards, "vec_id", "place"
    ).sortWithinPartitions("vec_id")
    blocks = sorted_df.mapInArrow(partial(_index_blocks, block_rows), _INDEX_SCHEMA)
    index = settle(
        blocks.withColumn("shard", pmod(spark_partition_id(), lit(num_shards)))
    )

    query_hash = xxhash64("vec_id", "weights")
    batch_id = pmod(query_hash, lit(num_batches)).cast("int")
    batched_df = queries.withColumns({"query_hash": query_hash, "batch": batch_id})
    sides = batched_df.withColumn(
        "shard", _explode_range(num_shards)
    ), index.withColumn("batch", _explode_range(num_batches))
    tiles = [
        side.repartition(num_shards, "shard", "batch").groupBy("shard", "batch")
        for side in sides
    ]
    hits = (
        tiles[0]
        .cogroup(tiles[1])
        .applyInArrow(lambda q, b: _search_tile(k, q, b), _HITS_SCHEMA)
    )
    rank_window = Window.partitionBy("query_id", "query_hash").orderBy(
        desc("score"), "vec_id"
    )
    ranked_df = hits.withColumn("rank", row_number().over(rank_window)).filter(
        col("rank") <= k
    )
    return ranked_df.select("query_id", "rank", "vec_id", "score")


def _explode_range(count: int) -> Column:
    return explode(sequence(lit(0), lit(count - 1)))


def _to_matrix(vectors: pa.Array, width: int | None = None) -> np.ndarray:
    """Stack vectors as matrix rows, truncated or zero-padded to a common width."""
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), lengths.max(initial=width or 1)), np.int64)
    matrix[sequence_indices(lengths), concat_ranges(0, lengths)] = (
        vectors.flatten().to_numpy()
    )
    return matrix[:, :width]


def _to_list_array(matrix: np.ndarray) -> pa.Array:
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def _index_blocks(
    block_rows: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        weights = _to_matrix(batch["weights"])
        starts = np.arange(0, len(batch), block_rows)
        offsets = np.append(starts, len(batch)).astype(np.int32)
        yield pa.record_batch(
            {
                "ids": pa.ListArray.from_arrays(offsets, batch["vec_id"]),
                "forward": pa.ListArray.from_arrays(offsets, _to_list_array(weights)),
                "maxima": _to_list_array(np.maximum.reduceat(weights, starts)),
                "minima": _to_list_array(np.minimum.reduceat(weights, starts)),
            }
        )


def _search_tile(k: int, queries: pa.Table, index: pa.Table) -> pa.Table:
    ids, forward, maxima, minima = (
        index[name].combine_chunks() for name in ("ids", "forward", "maxima", "minima")
    )
    weights = _to_matrix(queries["weights"].combine_chunks())
    block_sizes = ids.value_lengths().to_numpy()
    num_terms = weights.shape[1]
    block_ids = _to_matrix(ids)
    filled = np.arange(block_ids.shape[1]) < block_sizes[:, None]
    vectors = np.zeros((*filled.shape, num_terms), np.int64)
    vectors[filled] = _to_matrix(forward.flatten(), num_terms)
    blocks = Blocks(
        block_ids,
        filled,
        vectors,
        _to_matrix(maxima, num_terms),
        _to_matrix(minima, num_terms),
    )
    hits = search_blocks(queries["vec_id"].to_numpy(), weights, blocks, k)
    query_columns = queries.select(["vec_id", "query_hash"]).take(hits.query).columns
    names = ["query_id", "query_hash", "vec_id", "score"]
    return pa.table([*query_columns, hits.vec_id, hits.score], names)


def search_blocks(
    query_ids: np.ndarray, weights: np.ndarray, blocks: Blocks, k: int
) -> Hits:
    """Search one shard. At each step, every active query scores its next block in bound order."""
    dtype = _lossless_dtype(weights, blocks.forward)
    weights = weights.astype(dtype)
    forward = blocks.forward.astype(dtype)
    upper_bounds = _as_long(
        np.maximum(weights, 0) @ blocks.maxima.T.astype(dtype)
        + np.minimum(weights, 0) @ blocks.minima.T.astype(dtype)
    )
    block_order = np.argsort(upper_bounds, axis=1)[:, ::-1]
    chunk_size = max(1, _WEIGHTS_PER_CHUNK // math.prod(forward.shape[1:]))

    kth_scores = np.full(len(weights), _LONG.min)
    top_hits = np.empty((3, 0), np.int64)
    active = np.arange(len(weights))
    blocks_scored = 0
    for step in range(block_order.shape[1]):
        active = active[
            upper_bounds[active, block_order[active, step]] >= kth_scores[active]
        ]
        if not len(active):
            break
        blocks_scored += len(active)
        candidates = [top_hits]
        for query_idx in np.split(active, range(chunk_size, len(active), chunk_size)):
            block_idx = block_order[query_idx, step]
            ids = blocks.ids[block_idx]
            scores = _as_long(forward[block_idx] @ weights[query_idx, :, None])[..., 0]
            is_candidate = (scores >= kth_scores[query_idx, None]) & (
                ids != query_ids[query_idx, None]
            )
            hit_idx = np.nonzero(is_candidate & blocks.filled[block_idx])
            candidates.append(
                np.stack([query_idx[hit_idx[0]], ids[hit_idx], scores[hit_idx]])
            )

        top_hits = np.hstack(candidates)
        top_hits = top_hits[:, np.lexsort([top_hits[1], ~top_hits[2], top_hits[0]])]
        rank = (
            np.arange(top_hits.shape[1])
            - lengths_to_offsets(np.bincount(top_hits[0]))[top_hits[0]]
            + 1
        )
        kth_scores[top_hits[0, rank == k]] = top_hits[2, rank == k]
        top_hits = top_hits[:, rank <= k]
    return Hits(*top_hits, blocks_scored)


def _lossless_dtype(weights: np.ndarray, forward: np.ndarray) -> type:
    """Return the fastest dtype that represents every partial sum exactly."""
    max_l1_norm = np.abs(weights.astype(float)).sum(axis=1).max(initial=0)
    sum_bound = max_l1_norm * np.abs(forward.astype(float)).max(initial=0)
    return (
        np.float32 if sum_bound < 2**23 else np.float64 if sum_bound < 2**52 else object
    )


def _as_long(scores: np.ndarray) -> np.ndarray:
    clamped = scores.clip(_LONG.min, _LONG.max) if scores.dtype == object else scores
    return clamped.astype(np.int64)
