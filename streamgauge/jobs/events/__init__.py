"""Batch jobs that profile the event tables to tune streams and correct their results."""

from streamgauge.jobs.events.backfill import window_count_backfill
from streamgauge.jobs.events.dropped import late_correction_merge, late_dropped_groups
from streamgauge.jobs.events.keys import (
    approx_heavy_ids,
    hot_key_report,
    partition_occupancy,
    top_ids_per_window,
)
from streamgauge.jobs.events.lateness import (
    approx_lateness_quantiles,
    lateness_profile,
    window_settle_times,
)
from streamgauge.jobs.events.tradeoffs import (
    state_size_by_mode,
    trigger_interval_tradeoff,
    watermark_delay_tradeoff,
)

__all__ = [
    "approx_heavy_ids",
    "approx_lateness_quantiles",
    "hot_key_report",
    "late_correction_merge",
    "late_dropped_groups",
    "lateness_profile",
    "partition_occupancy",
    "state_size_by_mode",
    "top_ids_per_window",
    "trigger_interval_tradeoff",
    "watermark_delay_tradeoff",
    "window_count_backfill",
    "window_settle_times",
]
