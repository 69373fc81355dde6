"""Trace the downstream impact of failed streams through table lineage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit

from streamgauge.operators.graph import select_nearest_per_key, find_nearest_seeds
from streamgauge.operators.lookup import lookup_join
from streamgauge.operators.merge import get_latest_per_key
from streamgauge.sources.tables import read_table
from streamgauge.sources.workspace import materialize

FATAL_OUTCOMES = ("failed", "out_of_memory")


def trace_upstream_failures(runs: DataFrame) -> DataFrame:
    """Return queries whose latest run failed and their dependents, each with its nearest failure.

    The traversal uses tables as vertices to avoid joining a table's writers to its readers.
    """
    run_lineage = runs.select(
        "query_id", "started_at", "run_id", "source_tables", "sink_table", "outcome"
    )
    latest_runs = materialize(
        get_latest_per_key(run_lineage, ["query_id"], ["started_at", "run_id"])
    )
    has_failed = col("outcome").isin(*FATAL_OUTCOMES)
    failed_queries = latest_runs.filter(has_failed).withColumn("seed", col("query_id"))
    query_sources = latest_runs.withColumn("source", explode("source_tables"))

    stale_tables = find_nearest_seeds(
        edges=query_sources.withColumnRenamed("sink_table", "target"),
        seeds=failed_queries.withColumnRenamed("sink_table", "node").dropna(
            subset="node"
        ),
    ).withColumnRenamed("node", "source")
    downstream_queries = lookup_join(
        query_sources, stale_tables, "source", spread_by=["query_id"], how="inner"
    )

    causes = failed_queries.select(
        "query_id", lit(0).alias("hops"), "seed"
    ).unionByName(
        downstream_queries.select("query_id", (col("hops") + 1).alias("hops"), "seed")
    )
    return select_nearest_per_key(causes, "query_id").withColumnRenamed(
        "seed", "cause_query_id"
    )


def downstream_of_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find streams that depend directly or transitively on a failed stream."""
    return trace_upstream_failures(read_table(spark, data_dir, "stream_runs"))
