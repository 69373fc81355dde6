"""Utilities to start, feed, monitor and stop streaming queries."""
