"""Fault injection helpers for simulating job crashes."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from unittest.mock import patch

import pytest

from streamgauge.sources.files import Location

CRASH_MESSAGE = "simulated crash"


@contextmanager
def crash_at(target: str, *, after: bool) -> Iterator[None]:
    """Inject and expect a crash just before or after a rename to a path ending in `target`.

    Directory renames publish commits and release slices, so they are the critical failure points.
    """
    original_rename = Location.rename

    def rename_with_fault(source: Location, destination: Location) -> None:
        is_target = destination.path.endswith(target)
        if after or not is_target:
            original_rename(source, destination)
        if is_target:
            raise OSError(CRASH_MESSAGE)

    with patch.object(Location, "rename", rename_with_fault), pytest.raises(
        Exception, match=CRASH_MESSAGE
    ):
        yield
