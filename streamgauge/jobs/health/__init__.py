"""Stream health reports built from stored telemetry."""

from streamgauge.jobs.health.durations import (
    approx_duration_percentiles,
    batch_duration_outliers,
    batch_phase_report,
    slowest_batches,
)
from streamgauge.jobs.health.fleet import (
    health_scorecard,
    restart_report,
    settings_comparison,
)
from streamgauge.jobs.health.hardware import instance_type_report
from streamgauge.jobs.health.lineage import downstream_of_failures
from streamgauge.jobs.health.machines import (
    batch_driver_memory,
    cluster_batch_overlap,
    driver_or_worker_bound,
    node_load_heatmap,
    resource_growth,
)
from streamgauge.jobs.health.state import (
    complete_output_growth,
    state_exhaustion_forecast,
    state_growth,
    state_report,
)
from streamgauge.jobs.health.tasks import (
    shuffle_partition_advice,
    small_file_report,
    spill_gc_report,
    stage_skew_report,
    straggler_causes,
)
from streamgauge.jobs.health.throughput import backlog_episodes, rate_report
from streamgauge.jobs.health.triggers import (
    idle_trigger_report,
    silent_run_gaps,
    trigger_overrun_report,
)
from streamgauge.jobs.health.watermarks import watermark_lag_report, watermark_stalls

__all__ = [
    "approx_duration_percentiles",
    "backlog_episodes",
    "batch_driver_memory",
    "batch_duration_outliers",
    "batch_phase_report",
    "cluster_batch_overlap",
    "complete_output_growth",
    "downstream_of_failures",
    "driver_or_worker_bound",
    "health_scorecard",
    "idle_trigger_report",
    "instance_type_report",
    "node_load_heatmap",
    "rate_report",
    "resource_growth",
    "restart_report",
    "settings_comparison",
    "shuffle_partition_advice",
    "silent_run_gaps",
    "slowest_batches",
    "small_file_report",
    "spill_gc_report",
    "stage_skew_report",
    "state_exhaustion_forecast",
    "state_growth",
    "state_report",
    "straggler_causes",
    "trigger_overrun_report",
    "watermark_lag_report",
    "watermark_stalls",
]
