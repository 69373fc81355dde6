"""Streaming query configuration."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from streamgauge.functions.clock import MILLISECOND

STATE_STORE_KEY = "spark.sql.streaming.stateStore.providerClass"
SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"

# The default provider keeps state on the executor heap; RocksDB keeps it on local disk.
STATE_STORE_PROVIDERS = {
    "default": "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider",
    "rocksdb": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}

PARTITIONS_PER_NODE = 4
TRIGGER_INTERVAL = timedelta(seconds=5)


class SettingsIgnoredError(RuntimeError):
    """Raised when a query's effective settings differ from the requested ones."""


@dataclass(frozen=True)
class StreamSettings:
    """Execution settings. These do not affect the results of complete-mode or stateless queries.

    Attributes:
        state_store: ``rocksdb`` or ``default``.
        shuffle_partitions: the number of state partitions; None to use the session's value if
            set, otherwise one per core.
        trigger_interval: the time between batches; None to start each as soon as possible.
        scheduler_pool: the pool that the stream's jobs run in, if ``spark.scheduler.mode`` is FAIR.

    A checkpoint pins the state store provider and partition count of the run that created it.
    """

    state_store: str = "rocksdb"
    shuffle_partitions: int | None = None
    trigger_interval: timedelta | None = None
    scheduler_pool: str | None = None

    def __post_init__(self) -> None:
        if self.state_store not in STATE_STORE_PROVIDERS:
            raise ValueError(
                f"state_store must be one of {', '.join(STATE_STORE_PROVIDERS)}"
            )
        if self.shuffle_partitions is not None and self.shuffle_partitions < 1:
            raise ValueError("shuffle_partitions must be at least 1")

    @property
    def trigger_ms(self) -> int | None:
        """The trigger interval in milliseconds, as stored in the telemetry tables."""
        return self.trigger_interval // MILLISECOND if self.trigger_interval else None

    def partitions(self, spark: SparkSession) -> int:
        """Return the state partition count, avoiding Spark's rarely suitable default of 200."""
        configured = self.shuffle_partitions or spark.conf.get(
            SHUFFLE_PARTITIONS_KEY, None
        )
        return int(configured or spark.sparkContext.defaultParallelism)

    def sql_conf(self, spark: SparkSession) -> dict[str, str]:
        """Return the session config to apply when starting the query."""
        return {
            STATE_STORE_KEY: STATE_STORE_PROVIDERS[self.state_store],
            SHUFFLE_PARTITIONS_KEY: str(self.partitions(spark)),
            # Upload only the batch's changes on commit instead of a state store snapshot.
            "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
            # Spark's defaults, pinned because they decide which rows are dropped or emitted.
            "spark.sql.streaming.multipleWatermarkPolicy": "min",
            "spark.sql.streaming.statefulOperator.allowMultiple": "true",
        }

    def confirm(self, spark: SparkSession, query: StreamingQuery) -> None:
        """Raise if the latest progress report shows a different state store or partition count."""
        progress = query.lastProgress
        expected = (self.state_store, self.partitions(spark))
        for operator in progress.stateOperators if progress else []:
            uses_rocksdb = any(
                name.startswith("rocksdb") for name in operator.customMetrics
            )
            actual = (
                "rocksdb" if uses_rocksdb else "default",
                operator.numShufflePartitions,
            )
            if actual != expected:
                raise SettingsIgnoredError(
                    f"stream {query.name} ran with {actual} instead of {expected}; "
                    "a checkpoint keeps the settings of its first run"
                )


DEFAULT_SETTINGS = StreamSettings()
TWO_NODE_SETTINGS = StreamSettings(shuffle_partitions=2 * PARTITIONS_PER_NODE)
