"""As-of join that matches each row to the latest preceding sample without a many-to-many join."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, isnull, sequence, struct, when

from streamgauge.functions.clock import shift_timestamp, time_bucket_index
from streamgauge.functions.conditions import all_not_null
from streamgauge.operators.lookup import find_hot_keys, replicate_for_salts, add_salt

# Number of time slots per tolerance interval. Each slot can be processed by a separate task.
SLOTS_PER_TOLERANCE = 6

_SLOT = "_slot"
_SALT = "_salt"
_MARKER = "_mark"


def asof_join(
    df: DataFrame,
    samples: DataFrame,
    key: str,
    time_col: str,
    value_col: str,
    tolerance: timedelta,
) -> DataFrame:
    """Add ``value_col`` from the key's latest sample at or before each row, within ``tolerance``.

    Both inputs must have the ``key`` and ``time_col`` columns. Timestamp ties resolve to the
    greatest value, and unmatched rows get null. Each slot's last sample is carried forward to the
    later slots within the tolerance, then rows and samples are sorted together per key and slot.
    Skewed slots, including those with a null key, have their rows salted and samples replicated.
    """
    slot = time_bucket_index(time_col, -(-tolerance // SLOTS_PER_TOLERANCE)).alias(
        _SLOT
    )
    markers = samples.filter(all_not_null(key, time_col)).select(
        key, slot, struct(time_col, value_col).alias(_MARKER)
    )
    following_slots = sequence(col(_SLOT) + 1, col(_SLOT) + SLOTS_PER_TOLERANCE)
    carryover = (
        markers.groupBy(key, _SLOT)
        .agg(F.max(_MARKER).alias(_MARKER))
        .withColumn(_SLOT, explode(following_slots))
    )
    slotted_df = df.select("*", slot)
    hot_keys = find_hot_keys(slotted_df, key, _SLOT)
    all_markers = markers.unionByName(carryover).withColumn(
        time_col, col(_MARKER)[time_col]
    )
    timeline = add_salt(slotted_df, hot_keys, df.columns, _SALT).unionByName(
        replicate_for_salts(all_markers, hot_keys, _SALT), allowMissingColumns=True
    )

    latest = F.max(_MARKER).over(
        Window.partitionBy(key, _SLOT, _SALT).orderBy(time_col)
    )
    matched = when(
        latest[time_col] >= shift_timestamp(time_col, -tolerance), latest[value_col]
    )
    return (
        timeline.withColumn(value_col, matched)
        .filter(isnull(_MARKER))
        .select(*df.columns, value_col)
    )
