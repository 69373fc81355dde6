"""Jobs that create, load, validate and compact the event tables."""

from streamgauge.jobs.tables.build import build_event_tables, generate_load_events
from streamgauge.jobs.tables.compact import compact_event_files
from streamgauge.jobs.tables.consolidate import consolidate_events
from streamgauge.jobs.tables.inspection import (
    clean_schema_names,
    preview_newest_events,
    snapshot_input_table,
    verify_event_tables,
)
from streamgauge.jobs.tables.load import load_event_tables

__all__ = [
    "build_event_tables",
    "clean_schema_names",
    "compact_event_files",
    "consolidate_events",
    "generate_load_events",
    "load_event_tables",
    "preview_newest_events",
    "snapshot_input_table",
    "verify_event_tables",
]
