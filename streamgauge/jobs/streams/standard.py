"""Definitions of the five standard streams, from passthrough to watermarked count."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace
from datetime import timedelta

from pyspark.sql import DataFrame

from streamgauge.operators.windows import (
    WATERMARK_DELAY,
    WINDOW,
    count_per_start,
    count_per_window,
    with_watermark,
)
from streamgauge.sources.files import Location
from streamgauge.sources.schemas import BASE_TABLE, ERROR_TABLES
from streamgauge.sources.tables import union_all
from streamgauge.streaming.runner import Stream
from streamgauge.streaming.settings import TRIGGER_INTERVAL, StreamSettings

# Maps a table name to a streaming DataFrame, read from a data folder, the catalog or a replay.
Source = Callable[[str], DataFrame]

OUTPUT_MODES = ("append", "update", "complete")


@dataclass(frozen=True)
class WindowedCountConfig:
    """Overrides for a windowed count. Fields set to None keep the definition's value."""

    output_mode: str | None = None
    window: timedelta | None = None
    watermark_delay: timedelta | None = None


@dataclass(frozen=True)
class StreamDefinition:
    """A source-independent definition of a streaming query over a union of tables."""

    name: str
    tables: tuple[str, ...]
    output_mode: str
    aggregate: Callable[[DataFrame, timedelta], DataFrame] | None = None
    watermark_delay: timedelta | None = None
    trigger_interval: timedelta | None = None
    window: timedelta = WINDOW

    def named(self, name: str) -> StreamDefinition:
        """Return a renamed copy that can run concurrently with the original."""
        return replace(self, name=name)

    def counting(self, config: WindowedCountConfig) -> StreamDefinition:
        """Apply overrides. A changed definition is renamed because it needs its own checkpoint."""
        updated = replace(
            self, **{name: value for name, value in vars(config).items() if value}
        )
        durations = filter(None, (updated.window, updated.watermark_delay))
        parts = [
            self.name,
            updated.output_mode,
            *(f"{d.total_seconds():g}s" for d in durations),
        ]
        return self if updated == self else updated.named("_".join(parts))

    def over(
        self, source: Source, folder: Location, settings: StreamSettings
    ) -> Stream:
        """Build a runnable stream. A trigger interval in ``settings`` takes precedence."""
        df = union_all(map(source, self.tables))
        if self.watermark_delay:
            df = with_watermark(df, self.watermark_delay)
        if self.aggregate:
            df = self.aggregate(df, self.window)
        if not settings.trigger_interval:
            settings = replace(settings, trigger_interval=self.trigger_interval)
        return Stream(self.name, df, folder, self.output_mode, settings)


STANDARD_STREAMS = {
    definition.name: definition
    for definition in (
        StreamDefinition("plain", (BASE_TABLE,), "append"),
        StreamDefinition(
            "timed", (BASE_TABLE,), "append", trigger_interval=TRIGGER_INTERVAL
        ),
        StreamDefinition("complete", (BASE_TABLE,), "complete", count_per_start),
        StreamDefinition(
            "union_complete",
            ERROR_TABLES,
            "complete",
            count_per_window,
            WATERMARK_DELAY,
        ),
        StreamDefinition(
            "union_append", ERROR_TABLES, "append", count_per_window, WATERMARK_DELAY
        ),
    )
}
