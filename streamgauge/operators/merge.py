"""Deduplicate rows by keeping the latest version per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import max_by, struct


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return the row that sorts last by ``order_by`` for each key, plus any ``extra_aggs``.

    Uses an aggregation, so the versions of a hot key are combined map-side before the shuffle.
    """
    value_cols = [name for name in df.columns if name not in keys]
    latest = max_by(struct(*value_cols), struct(*order_by)).alias("_newest")
    return (
        df.groupBy(*keys)
        .agg(latest, *extra_aggs)
        .select("*", "_newest.*")
        .drop("_newest")
    )
