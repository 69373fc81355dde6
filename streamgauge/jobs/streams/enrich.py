"""Stream-static joins that enrich events with account details."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count_if, isnotnull, lit, nullif

from streamgauge.functions.text import normalize_label
from streamgauge.operators.lookup import lookup_join
from streamgauge.operators.windows import event_window
from streamgauge.sources.schemas import EVENT_TYPE_BY_TABLE
from streamgauge.sources.tables import (
    read_table,
    row_origin_hash,
    stream_table,
    union_all,
)
from streamgauge.sources.workspace import get_job_folder
from streamgauge.streaming.runner import Stream
from streamgauge.streaming.settings import DEFAULT_SETTINGS, StreamSettings

UNKNOWN_TIER = "unknown"


def enrich_with_accounts(
    logins: DataFrame, accounts: DataFrame, history: DataFrame
) -> DataFrame:
    """Add account details to a file stream of logins, using ``history`` to detect hot keys."""
    with_origin = logins.select(
        "id", "event_time", "arrived_at", row_origin_hash().alias("origin")
    )
    account_details = accounts.select(
        "id", "user_name", "tier", lit(True).alias("known")
    )
    joined = lookup_join(
        with_origin, account_details, "id", spread_by=["origin"], census=history
    )
    return joined.drop("origin").withColumn("known", isnotnull("known"))


def enrich_login_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: StreamSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Add the account's name and tier to every login, keeping logins with no matching account.

    Every batch rescans the accounts table, so any backlog is processed in a single batch.
    """
    enriched = enrich_with_accounts(
        stream_table(spark, data_dir, "login_events", paced=False),
        read_table(spark, data_dir, "accounts"),
        history=read_table(spark, data_dir, "login_events"),
    )
    name = "enrich_login_stream"
    folder = get_job_folder(spark, name, output_dir)
    return Stream(name, enriched, folder, settings=settings).drain_to_files()


def error_share_by_tier(
    events: DataFrame, accounts: DataFrame, history: DataFrame
) -> DataFrame:
    """Count logins and errors per minute and tier; ``events`` must have ``kind`` and ``origin``."""
    tiers = accounts.select(
        "id", nullif(normalize_label("tier"), lit("")).alias("tier")
    )
    tier = coalesce("tier", lit(UNKNOWN_TIER)).alias("tier")
    return (
        lookup_join(events, tiers, "id", spread_by=["origin"], census=history)
        .groupBy(event_window(), tier)
        .agg(
            count_if(col("kind") == "login").alias("logins"),
            count_if(col("kind") == "error").alias("errors"),
        )
        .select("window.start", "tier", "logins", "errors")
        .withColumn("error_share", col("errors") / (col("logins") + col("errors")))
    )


def tier_error_rates(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: StreamSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Compute the streaming error rate (errors over all events) per minute and account tier."""

    def read_events(reader: Callable[[SparkSession, str, str], DataFrame]) -> DataFrame:
        return union_all(
            reader(spark, data_dir, table).select(
                "id",
                "event_time",
                lit(event_type).alias("kind"),
                row_origin_hash().alias("origin"),
            )
            for table, event_type in EVENT_TYPE_BY_TABLE.items()
        )

    accounts = read_table(spark, data_dir, "accounts")
    event_stream = read_events(partial(stream_table, paced=False))
    error_rates = error_share_by_tier(
        event_stream, accounts, history=read_events(read_table)
    )
    name = "tier_error_rates"
    folder = get_job_folder(spark, name, output_dir)
    return Stream(name, error_rates, folder, "complete", settings).drain_to_table()
