"""Jobs that collect streaming query progress reports and maintain live tables from them."""

from streamgauge.jobs.telemetry.alerts import state_growth_alerts
from streamgauge.jobs.telemetry.capture import (
    capture_stream_progress,
    output_mode_dashboard,
)
from streamgauge.jobs.telemetry.lines import (
    ingest_progress_lines,
    merge_progress_reports,
    run_lifecycle,
)
from streamgauge.jobs.telemetry.live import latest_query_status, progress_minute_rollup
from streamgauge.jobs.telemetry.monitor import monitor_live_stream

__all__ = [
    "capture_stream_progress",
    "ingest_progress_lines",
    "latest_query_status",
    "merge_progress_reports",
    "monitor_live_stream",
    "output_mode_dashboard",
    "progress_minute_rollup",
    "run_lifecycle",
    "state_growth_alerts",
]
