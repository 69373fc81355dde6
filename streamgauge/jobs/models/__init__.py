"""Machine learning models trained on streaming telemetry."""

from streamgauge.jobs.models.duration import batch_duration_model
from streamgauge.jobs.models.memory_risk import memory_failure_risk
from streamgauge.jobs.models.profiles import run_profile_clusters

__all__ = [
    "batch_duration_model",
    "memory_failure_risk",
    "run_profile_clusters",
]
