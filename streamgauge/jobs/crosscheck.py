"""Reference SQL queries for validating job results against a second engine.

The queries target DuckDB in the UTC time zone and read views named after the input tables. They
are stored in each job package's ``sql`` directory and favour readability over performance.
"""

from __future__ import annotations

from collections.abc import Callable
from importlib.resources import files


def equivalent_sql(job: Callable) -> str | None:
    """Return SQL for the job's full result, or None for measured, approximate or model output."""
    return _read_sibling_file(job, f"{job.__name__}.sql")


def deterministic_columns_sql(job: Callable) -> str | None:
    """Return SQL for the deterministic columns of a partly nondeterministic result, if available."""
    return _read_sibling_file(job, f"{job.__name__}_exact_part.sql")


def _read_sibling_file(job: Callable, filename: str) -> str | None:
    package, _, _ = job.__module__.rpartition(".")
    if not package:
        return None
    sql_file = files(package) / "sql" / filename
    return sql_file.read_text(encoding="utf-8") if sql_file.is_file() else None
