"""Salted joins that distribute the rows of a hot key across many tasks.

Adaptive query execution splits skewed joins only when both sides come directly from a shuffle, and
never in a stateful stream. Most joins here have an aggregate on one side, so they are salted
explicitly.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from streamgauge.plans.estimates import fits_broadcast
from streamgauge.sources.workspace import materialize

SPLITS_PER_PARTITION = 2

_HOT_KEY_PREFIX = "heavy_"
_SALT = "_salt"


def find_hot_keys(
    df: DataFrame,
    *keys: str,
    partitions: int | None = None,
    figures: Sequence[Column] = (),
) -> DataFrame:
    """Return the keys, including null, that would each fill more than half a shuffle partition.

    Each row has ``pieces``, the number of salt buckets needed to stay within that size, plus any
    aggregates in ``figures``. Row fractions sum to one, so there are fewer than two hot keys per
    partition regardless of data size. This bound makes the result safe to broadcast.
    """
    partitions = partitions or int(
        df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    grouped = df.groupBy(*(col(key).alias(_HOT_KEY_PREFIX + key) for key in keys))
    key_counts = grouped.agg(count("*").alias("count"), *figures)
    row_fraction = col("count") / df.agg(count("*")).scalar()
    salt_count = ceil(row_fraction * (SPLITS_PER_PARTITION * partitions))
    return (
        key_counts.withColumn("pieces", salt_count)
        .filter(col("pieces") > 1)
        .drop("count")
    )


def with_salt_counts(df: DataFrame, hot_keys: DataFrame) -> DataFrame:
    """Join the :func:`find_hot_keys` statistics to each row. Other keys get ``pieces`` of 1."""
    keys = [name for name in hot_keys.columns if name.startswith(_HOT_KEY_PREFIX)]
    join_cond = [
        col(name).eqNullSafe(col(name.removeprefix(_HOT_KEY_PREFIX))) for name in keys
    ]
    joined_df = df.join(broadcast(hot_keys), join_cond, "left").drop(*keys)
    return joined_df.withColumn("pieces", coalesce("pieces", lit(1)))


def add_salt(
    df: DataFrame, hot_keys: DataFrame, spread_by: Sequence[Column | str], salt_col: str
) -> DataFrame:
    """Add ``salt_col`` to distribute each key from :func:`find_hot_keys` across its salt buckets.

    The salt is a hash of the row's own values, so it is deterministic across task retries.
    """
    salt = pmod(xxhash64(*spread_by), "pieces")
    return with_salt_counts(df, hot_keys).select(*df.columns, salt.alias(salt_col))


def replicate_for_salts(df: DataFrame, hot_keys: DataFrame, salt_col: str) -> DataFrame:
    """Replicate each row once per salt value that :func:`add_salt` can assign to its key."""
    all_salts = explode(sequence(lit(0), col("pieces") - 1))
    return with_salt_counts(df, hot_keys).select(*df.columns, all_salts.alias(salt_col))


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    *keys: str,
    spread_by: Sequence[Column | str],
    how: str = "left",
    census: DataFrame | None = None,
) -> DataFrame:
    """Join ``df`` to a lookup table with one row per join key; ``how`` is ``left`` or ``inner``.

    The lookup table is broadcast if it fits the session's broadcast threshold. Otherwise the hot
    keys of ``df`` are salted using the ``spread_by`` columns. They are detected by counting ``df``,
    or a ``census`` with a similar key distribution that is cheaper to count, such as the source
    table of a derived DataFrame or a static copy of a stream. An unrepresentative ``census``
    affects only partition balance, never correctness.
    """
    if fits_broadcast(lookup_df):
        return df.join(broadcast(lookup_df), list(keys), how)
    hot_keys = find_hot_keys(df if census is None else census, *keys)
    if df.isStreaming:
        hot_keys = materialize(hot_keys)
    salted_df = add_salt(df, hot_keys, spread_by, _SALT)
    return salted_df.join(
        replicate_for_salts(lookup_df, hot_keys, _SALT), [*keys, _SALT], how
    ).drop(_SALT)
