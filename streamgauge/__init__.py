"""Spark event streaming and stream health reporting."""

__version__ = "0.1.0"
