"""Jobs that read the event tables as streams."""

from streamgauge.jobs.streams.complete import (
    approx_window_ids,
    recent_window_counts,
    union_window_complete,
    window_count_complete,
)
from streamgauge.jobs.streams.correlate import join_errors_to_logins
from streamgauge.jobs.streams.enrich import enrich_login_stream, tier_error_rates
from streamgauge.jobs.streams.explore import explore_stream_settings
from streamgauge.jobs.streams.introspection import open_window_state, stream_plan_report
from streamgauge.jobs.streams.passthrough import (
    stream_passthrough,
    stream_passthrough_timed,
)
from streamgauge.jobs.streams.resize import resize_stream_state
from streamgauge.jobs.streams.suite import run_stream_suite
from streamgauge.jobs.streams.unmatched import errors_without_login
from streamgauge.jobs.streams.validation import output_mode_validation

__all__ = [
    "approx_window_ids",
    "enrich_login_stream",
    "errors_without_login",
    "explore_stream_settings",
    "join_errors_to_logins",
    "open_window_state",
    "output_mode_validation",
    "recent_window_counts",
    "resize_stream_state",
    "run_stream_suite",
    "stream_passthrough",
    "stream_passthrough_timed",
    "stream_plan_report",
    "tier_error_rates",
    "union_window_complete",
    "window_count_complete",
]
