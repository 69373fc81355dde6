"""Registry of schedulable jobs.

A job is a function of ``(spark, data_dir)`` that returns a DataFrame. Jobs that write output also
accept an ``output_dir``. Most jobs have a companion DataFrame transformation in the same module,
so the logic can be applied to data from other sources.
"""

from __future__ import annotations

from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from streamgauge.jobs import events, health, models, streams, tables, telemetry

Job = Callable[..., DataFrame]

AREAS = (tables, streams, events, telemetry, health, models)


def collect_jobs(*modules: ModuleType) -> dict[str, Job]:
    """Return the jobs exported by the given modules, keyed by name."""
    return {
        name: getattr(module, name) for module in modules for name in module.__all__
    }


JOBS = collect_jobs(*AREAS)
