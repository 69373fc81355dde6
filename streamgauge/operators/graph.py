"""Shortest-path distances in a directed graph, computed with iterative joins."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, when

from streamgauge.operators.lookup import lookup_join
from streamgauge.sources.stored import AppendTable
from streamgauge.sources.workspace import new_unique_folder, materialize

# Most graphs converge within this many iterations and so avoid the cost of path compression.
PLAIN_STEPS = 6


def find_nearest_seeds(
    edges: DataFrame, seeds: DataFrame, plain_steps: int = PLAIN_STEPS
) -> DataFrame:
    """Return every ``node`` reachable from a seed, with the ``hops`` from its nearest ``seed``.

    ``edges`` has ``source`` and ``target``; ``seeds`` has ``node`` and ``seed``. Ties resolve to
    the smallest seed. Each iteration expands only the previous frontier and is written to shared
    storage, so the plan does not grow and losing an executor costs at most one iteration. After
    ``plain_steps``, each iteration also halves unvisited chains (pointer jumping), so long chains
    do not dominate the run time.
    """
    edges = (
        edges.filter(col("source") != col("target"))
        .select("source", "target")
        .distinct()
    )
    edges = materialize(edges.withColumn("length", lit(1)))
    candidates = seeds.select("node", lit(0).alias("hops"), "seed")
    distances = AppendTable(
        new_unique_folder(edges.sparkSession, "distances"), candidates.schema
    )

    for step in count():
        frontier = distances.read_commit(
            distances.append(
                _filter_improved_paths(
                    select_nearest_per_key(candidates, "node"), distances.read()
                )
            )
        )
        if frontier.isEmpty():
            break
        if step >= plain_steps:
            edges = materialize(_shortcut_edges(edges, distances.read()))
        sources = frontier.withColumnRenamed("node", "source")
        candidates = lookup_join(
            edges, sources, "source", spread_by=["target"], how="inner"
        ).select(
            col("target").alias("node"),
            (col("hops") + col("length")).alias("hops"),
            "seed",
        )
    return select_nearest_per_key(distances.read(), "node")


def select_nearest_per_key(candidates: DataFrame, key: str) -> DataFrame:
    """Return the candidate with the fewest ``hops`` per key, breaking ties by smallest ``seed``."""
    best = F.min(struct("hops", "seed")).alias("best")
    return candidates.groupBy(key).agg(best).select(key, "best.*")


def _filter_improved_paths(candidates: DataFrame, distances: DataFrame) -> DataFrame:
    distance = struct("hops", "seed")
    known_paths = distances.select(
        col("node").alias("known_node"), distance.alias("known")
    )
    not_improved = (col("node") == col("known_node")) & (col("known") <= distance)
    return candidates.join(known_paths, not_improved, "left_anti")


def _shortcut_edges(edges: DataFrame, distances: DataFrame) -> DataFrame:
    """Compress paths through unvisited nodes without changing distances or adding edges.

    An unvisited node with in-degree 1 is reachable only through its predecessor, so its outgoing
    edges can start there instead. One with in-degree 0 is unreachable, so its edges are dropped.
    """
    in_edges = edges.select(
        col("target").alias("node"), struct("source", "length").alias("way")
    )
    visited = distances.select("node")
    single_in_edge = when(F.count("*") == 1, F.min("way"))
    candidate_sources = (
        in_edges.unionByName(visited, allowMissingColumns=True)
        .groupBy(col("node").alias("source"))
        .agg(single_in_edge.alias("way"))
    )
    return (
        lookup_join(
            edges, candidate_sources, "source", spread_by=["target"], how="inner"
        )
        .groupBy(coalesce("way.source", "source").alias("source"), "target")
        .agg(F.min(col("length") + coalesce("way.length", lit(0))).alias("length"))
        .filter(col("source") != col("target"))
    )
