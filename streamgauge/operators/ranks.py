"""Exact percentiles and top-N rows per group, without sorting an entire group in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from streamgauge.operators.ordered import GroupTotal, Ordering, RunningSum

MILLISECONDS_PER_CHUNK = 65_536


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return each group's first ``n`` rows by ``order_by``, with the row number in ``place``.

    Spark also applies the limit before the shuffle, so each map task emits at most ``n`` rows
    per group.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(col("place") <= n)


def with_ranks(
    histogram: DataFrame,
    keys: Sequence[str],
    value_col: str,
    chunk_width: int,
    census: DataFrame | None = None,
) -> DataFrame:
    """Add the cumulative and total weights that :func:`percentile` needs to a histogram.

    The histogram has one row per group and distinct integer value, with its frequency in
    ``weight``. No task receives more than ``chunk_width`` values of one group. With a ``census``,
    only hot keys are chunked; see :meth:`Ordering.scan`.
    """
    weight = col("weight")
    return Ordering(tuple(keys), (value_col,), chunk_width).scan(
        histogram,
        census=census,
        weight_so_far=RunningSum(weight),
        total_weight=GroupTotal(weight),
    )


def percentile(value_col: str, percent: int) -> Column:
    """Return a nearest-rank percentile aggregate over the output of :func:`with_ranks`.

    It selects the value at 1-based rank ceil(n * percent / 100).
    """
    meets_rank = col("weight_so_far") * 100 >= col("total_weight") * percent
    return F.min(when(meets_rank, col(value_col)))


def median_durations(
    histogram: DataFrame,
    keys: Sequence[str],
    value_col: str,
    output_col: str,
    *extra_aggs: Column,
) -> DataFrame:
    """Compute each group's lower median and any ``extra_aggs`` from a millisecond histogram."""
    ranked_df = with_ranks(
        histogram, keys, value_col, MILLISECONDS_PER_CHUNK, census=histogram
    )
    return ranked_df.groupBy(*keys).agg(
        percentile(value_col, 50).alias(output_col), *extra_aggs
    )
