"""Capture streaming query execution plans and extract features from them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, regexp_count, substring_index
from pyspark.sql.streaming import StreamingQuery


def get_plan_text(query: StreamingQuery, *, extended: bool) -> str:
    """Return the ``query.explain`` output for the last micro-batch.

    This is the physical plan, or all four plans if ``extended`` is set.
    """
    return query._jsq.explainInternal(extended)


def with_plan_features(plans: DataFrame) -> DataFrame:
    """Add scan and shuffle counts and state and watermark flags from each physical ``plan``."""
    physical_plan = substring_index("plan", "== Physical Plan ==", -1)
    return plans.withColumns(
        {
            "scans": regexp_count(physical_plan, lit("FileScan ")),
            "shuffles": regexp_count(physical_plan, lit(r"\bExchange ")),
            "keeps_state": physical_plan.rlike(
                "StateStoreSave|StreamingSymmetricHashJoin"
            ),
            "has_watermark": physical_plan.contains("EventTimeWatermark"),
        }
    )
