"""Synthetic event generation for batch and streaming load tests.

Events are generated in numbered inserts whose size doubles up to a limit. Pseudorandom values are
hashes of the seed and the insert and event numbers, so any task can generate any partition and
task retries produce the same rows.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    current_timestamp,
    element_at,
    explode,
    least,
    lit,
    pmod,
    sequence,
    timestamp_micros,
    unix_micros,
    when,
    xxhash64,
)

from streamgauge.functions.clock import DAY, to_micros, shift_timestamp
from streamgauge.functions.numbers import floor_div
from streamgauge.sources.schemas import BASE_TABLE, SCHEMAS

# Each insert gets a pseudorandom value from 0 to 100 and is backdated one day if it exceeds 95.
RANDOM_OUTCOMES = 101
LATE_THRESHOLD = 95
LATE_EVENT_DELAY = DAY

INSERT_INTERVAL = timedelta(seconds=5)
WRITER_JOB_GROUP = "event table writer"


def inject_lateness(event_time: Column, random_value: Column) -> Column:
    """Backdate ``event_time`` for 5 out of every 101 values of the integer ``random_value``."""
    is_late = pmod(random_value, lit(RANDOM_OUTCOMES)) > LATE_THRESHOLD
    return when(is_late, shift_timestamp(event_time, -LATE_EVENT_DELAY)).otherwise(
        event_time
    )


@dataclass(frozen=True)
class LoadProfile:
    """Synthetic workload configuration for one table."""

    event_type: str
    with_late_inserts: bool
    seed: int = 0
    ids: int = 100
    first_size: int = 2
    full_size: int = 200
    interval: timedelta = INSERT_INTERVAL

    def inserts_for(self, num_events: int) -> int:
        """Return the minimum number of inserts needed to produce at least ``num_events`` events."""
        num_inserts = 0
        for size in self._ramp():
            if num_events <= 0:
                return num_inserts
            num_inserts = num_inserts + 1
            num_events = num_events - size
        return num_inserts + max(0, -(-num_events // self.full_size))

    def events(self, spark: SparkSession, num_inserts: int, start: Column) -> DataFrame:
        """Generate inserts 1 to ``num_inserts``, beginning one interval after ``start``."""
        insert_time = timestamp_micros(
            unix_micros(start) + col("id") * to_micros(self.interval)
        )
        return self._fill(spark.range(1, num_inserts + 1), col("id"), insert_time)

    def insert(self, spark: SparkSession, insert_no: int) -> DataFrame:
        """Generate the events for a single insert, timestamped at write time."""
        insert_df = spark.range(insert_no, insert_no + 1, numPartitions=1)
        return self._fill(insert_df, col("id"), current_timestamp())

    def stream(self, spark: SparkSession) -> DataFrame:
        """Return an unbounded stream of one full-size insert per batch, using the batch timestamp.

        The source emits one row per event so that the reported input rate is accurate.
        """
        reader = spark.readStream.format("rate-micro-batch").option(
            "rowsPerBatch", self.full_size
        )
        return self._draw(
            reader.load().select(
                (floor_div(col("value"), self.full_size) + 1).alias("round_no"),
                (col("value") % self.full_size + 1).cast("int").alias("event_no"),
                current_timestamp().alias("round_time"),
            )
        )

    def _ramp(self) -> list[int]:
        doublings = range(self.full_size.bit_length())
        return [
            size
            for step in doublings
            if (size := self.first_size << step) < self.full_size
        ]

    def _fill(
        self, inserts_df: DataFrame, insert_no: Column, insert_time: Column
    ) -> DataFrame:
        sizes = [*self._ramp(), self.full_size]
        size = element_at(lit(sizes), least(insert_no, lit(len(sizes))).cast("int"))
        events_df = inserts_df.select(
            insert_no.alias("round_no"),
            explode(sequence(lit(1), size)).alias("event_no"),
            insert_time.alias("round_time"),
        )
        return self._draw(events_df)

    def _draw(self, events_df: DataFrame) -> DataFrame:
        event_time = col("round_time")
        if self.with_late_inserts:
            event_time = inject_lateness(
                event_time, xxhash64(lit(self.seed), "round_no")
            )
        random_id = pmod(
            xxhash64(lit(self.seed), "round_no", "event_no"), lit(self.ids)
        )
        return events_df.withColumns(
            {
                "event_type": lit(self.event_type),
                "id": random_id,
                "event_time": event_time,
            }
        )


LOAD_PROFILES = {
    BASE_TABLE: LoadProfile("input", with_late_inserts=False, seed=1, first_size=1),
    "login_events": LoadProfile("login", with_late_inserts=False, seed=2),
    "error_events": LoadProfile("error", with_late_inserts=False, seed=3),
    "late_login_events": LoadProfile("login", with_late_inserts=True, seed=4),
    "late_error_events": LoadProfile("error", with_late_inserts=True, seed=5),
}


def to_table_schema(events_df: DataFrame, name: str) -> DataFrame:
    """Project generated events onto the declared schema of the named event table."""
    return events_df.withColumnRenamed("round_time", "arrived_at").select(
        *SCHEMAS[name].names
    )


def synthetic_stream(spark: SparkSession, name: str) -> DataFrame:
    """Stream a table's synthetic events directly from the generator to exclude storage overhead."""
    return to_table_schema(LOAD_PROFILES[name].stream(spark), name)
