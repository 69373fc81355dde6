"""Streaming alerts for continuous state growth.

Each run's counter is persisted in a table between micro-batches. Per-key streaming state would send
a run's entire backlog to one task; a table lets each batch be processed in parallel chunks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from streamgauge.functions.progress import state_rows
from streamgauge.operators.merge import get_latest_per_key
from streamgauge.operators.ordered import IncreasesSinceReset
from streamgauge.sources.files import Location
from streamgauge.sources.stored import AppendTable, SnapshotTable
from streamgauge.sources.tables import stream_table, union_all
from streamgauge.sources.telemetry import (
    TIME_ORDER,
    deduplicate_reports,
    with_run_columns,
)
from streamgauge.sources.workspace import get_job_folder, reused, temporary_table
from streamgauge.streaming.runner import Stream
from streamgauge.streaming.settings import DEFAULT_SETTINGS, StreamSettings

ALERT_AFTER_INCREASES = 10

SIZE_COLUMNS = ["run_id", "batch_id", "ts", "state_rows"]


def state_sizes(progress: DataFrame) -> DataFrame:
    """Select the columns needed for alerting from reports with a non-null state size."""
    with_state_rows = progress.withColumn("state_rows", state_rows())
    return with_state_rows.select(*SIZE_COLUMNS).dropna(subset="state_rows")


def find_runs_with_late_reports(counters: DataFrame, sizes: DataFrame) -> DataFrame:
    """Return the runs that have a report in ``sizes`` no newer than their stored counter."""
    sort_key = struct(*TIME_ORDER.by)
    oldest = sizes.groupBy("run_id").agg(F.min(sort_key).alias("oldest"))
    return (
        counters.join(oldest, "run_id")
        .filter(col("oldest") <= sort_key)
        .select("run_id")
    )


def count_consecutive_increases(counters: DataFrame, sizes: DataFrame) -> DataFrame:
    """Advance each run's counter using newer, already deduplicated reports.

    ``counters`` holds each run's latest report and ``rises``, the number of state increases since
    the last decrease. Returns those rows and the new reports, with ``rose`` flagging increases.
    """
    timeline = union_all([counters, sizes])
    streak = IncreasesSinceReset(col("state_rows"), head_start=col("rises"))
    streaks = TIME_ORDER.scan(timeline, census=sizes, streak=streak)
    return streaks.select(*SIZE_COLUMNS, "streak.*")


class StateGrowthAlertSink:
    """Sink for :func:`state_sizes` that appends an alert on a run's tenth consecutive increase.

    All sizes are persisted so that a run can be recomputed from the start when a late report
    arrives. If that moves or invalidates an alert, a row with ``change`` -1 retracts it.
    """

    def __init__(
        self, folder: Location, sizes: DataFrame, rises: int = ALERT_AFTER_INCREASES
    ) -> None:
        placeholder = lit(0).cast("bigint")
        alerts, counters = (
            sizes.withColumn(name, placeholder) for name in ("change", "rises")
        )
        self._sizes = AppendTable(folder / "sizes", sizes.schema)
        self._alerts = AppendTable(folder / "alerts", alerts.schema)
        self._counters = SnapshotTable(folder / "counters", counters.schema)
        self._rises = rises

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        """Process a micro-batch, committing counters last so a retry starts from the same state."""
        if self._counters.has(batch_id):
            return
        if not self._sizes.has(batch_id):
            self._sizes.append(deduplicate_reports(batch, "ts", "state_rows"), batch_id)
        counters = self._counters.read()
        sizes = self._sizes.read_commit(batch_id)
        alerts = self._alerts.read()

        with temporary_table(find_runs_with_late_reports(counters, sizes)) as late_runs:
            if late_runs.isEmpty():
                self._count(counters, sizes, alerts.limit(0), batch_id)
            else:
                history = self._sizes.read()
                sizes = sizes.unionByName(
                    with_run_columns(history, late_runs, history, "inner")
                ).distinct()
                stale_alerts = with_run_columns(alerts, late_runs, alerts, "inner")
                self._count(
                    counters.join(late_runs, "run_id", "anti"),
                    sizes,
                    stale_alerts,
                    batch_id,
                )

    def alerts(self) -> DataFrame:
        """Return the alerts that have not been retracted."""
        return _net_changes(self._alerts.read()).drop("change")

    def _count(
        self,
        counters: DataFrame,
        sizes: DataFrame,
        stale_alerts: DataFrame,
        batch_id: int,
    ) -> None:
        with reused(count_consecutive_increases(counters, sizes)) as streaks:
            if not self._alerts.has(batch_id):
                at_threshold = streaks.filter(
                    col("rose") & (col("rises") == self._rises)
                )
                new_alerts = at_threshold.select(*SIZE_COLUMNS, lit(1).alias("change"))
                retractions = stale_alerts.withColumn("change", -col("change"))
                self._alerts.append(
                    _net_changes(new_alerts.unionByName(retractions)), batch_id
                )
            latest = get_latest_per_key(
                streaks.drop("rose"), TIME_ORDER.keys, TIME_ORDER.by
            )
            self._counters.replace(latest, batch_id)


def _net_changes(alerts: DataFrame) -> DataFrame:
    totals = alerts.groupBy(*SIZE_COLUMNS).agg(F.sum("change").alias("change"))
    return totals.filter(col("change") != 0)


def state_growth_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: StreamSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Raise an alert when a run's state grows in ten batches with no decrease in between.

    A run can alert again only after its state shrinks. Reports are counted in event-time order,
    regardless of which file, micro-batch or run of this job delivers them.
    """
    name = "state_growth_alerts"
    folder = get_job_folder(spark, name, output_dir)
    sizes = state_sizes(stream_table(spark, data_dir, "stream_progress", paced=False))
    sink = StateGrowthAlertSink(folder, sizes)
    Stream(name, sizes, folder, "append", settings).drain(sink)
    return sink.alerts()
