"""Connected components, for a distributed edge DataFrame and for the subgraph within one task."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
)

from streamgauge.llm.tasks import settle, ship_library
from streamgauge.operators.lookup import lookup_join


def connected_components(edges: DataFrame, links_per_task: int = 250_000) -> DataFrame:
    """Map each connected ``node`` to its ``root``, the smallest node in its component.

    ``edges`` has two long columns of node ids. Roots have no output row of their own. Small-star and
    large-star steps (Kiveris et al., 2014) alternate until every component is a star. The steps never
    increase the edge count, and they halve long chains. Each iteration is materialized, so losing an
    executor recomputes at most one.
    """
    ship_library(edges.sparkSession)
    endpoints = greatest(*edges.columns).alias("node"), least(*edges.columns).alias(
        "root"
    )
    edges = settle(edges.select(*endpoints))
    num_partitions = max(1, math.ceil(edges.count() / links_per_task))
    while not _is_star_forest(stars := settle(_small_star(edges, num_partitions))):
        edges = _large_star(stars)
    return stars


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to its smallest one. High-degree nodes are salted."""
    min_neighbours = edges.groupBy(col("node").alias("root")).agg(
        F.min("root").alias("least")
    )
    joined_df = lookup_join(edges, min_neighbours, "root", spread_by=["node"])
    return joined_df.select("node", coalesce("least", "root").alias("root"))


def _small_star(edges: DataFrame, num_partitions: int) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest node reachable in the partition.

    Edges are partitioned by their larger endpoint to avoid skew on the root of a large component.
    """
    return edges.repartition(num_partitions, "node").mapInArrow(
        _contract, "node long, root long"
    )


def _contract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    endpoints = [np.stack([batch["node"], batch["root"]]) for batch in batches]
    if endpoints:
        nodes, node_indices = np.unique(np.hstack(endpoints), return_inverse=True)
        roots = nodes[local_roots(len(nodes), *node_indices)]
        yield pa.record_batch(
            {"node": nodes[nodes != roots], "root": roots[nodes != roots]}
        )


def _is_star_forest(edges: DataFrame) -> bool:
    endpoints = edges.select(posexplode(array("root", "node")).alias("is_leaf", "end"))
    has_extra_edge = (F.max("is_leaf") == 1) & (count("*") > 1)
    return (
        endpoints.groupBy("end")
        .agg(has_extra_edge.alias("open"))
        .filter("open")
        .count()
        == 0
    )


def local_roots(num_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the smallest connected node for each of a small graph's nodes, 0 to ``num_nodes - 1``."""
    roots = np.arange(num_nodes)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        left, right = roots[left], roots[right]
        left, right = left[left != right], right[left != right]
    return roots
