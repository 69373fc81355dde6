"""Window calculations over groups too large for one task.

A standard window sorts each entire group in a single task. This module splits a group into chunks
by sort key range and evaluates the window within each chunk in parallel. Each chunk is then
aggregated to one summary row, and only those rows are sorted per group to compute the state each
chunk inherits from the others. The results are identical to those of a standard window.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import timedelta
from typing import Protocol

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    first,
    greatest,
    isnotnull,
    lag,
    last,
    least,
    lit,
    max_by,
    min_by,
    struct,
    try_subtract,
    unix_micros,
    when,
)

from streamgauge.functions.clock import to_micros
from streamgauge.functions.conditions import all_not_null
from streamgauge.functions.numbers import floor_div
from streamgauge.operators.lookup import find_hot_keys, with_salt_counts

# Over-partition, because rows are not evenly distributed over the sort key.
CHUNKS_PER_SPLIT = 8

_CHUNK = "_chunk"
_SPAN = "_span"


class WindowMeasure(Protocol):
    """A window calculation, expressed as the four steps that :meth:`Ordering.scan` runs."""

    def local(self, row_window: WindowSpec) -> Column:
        """Compute the row's value using only the rows in its chunk."""

    def summary(self, local: Column, sort_key: Column) -> Column:
        """Aggregate a chunk into the state that other chunks need."""

    def inherited(self, summary: Column, summary_window: WindowSpec) -> Column:
        """Compute the state inherited from other chunks' summaries, or null if there is none."""

    def combined(self, local: Column, inherited: Column) -> Column:
        """Combine the chunk-local value and the inherited state into the row's final value."""


@dataclass(frozen=True)
class Ordering:
    """A window partitioned by ``keys`` and sorted on the ``by`` columns. All must be non-null.

    Each chunk spans ``chunk_width`` of the first sort column: a number for an integer column,
    or a duration for a timestamp.
    """

    keys: tuple[str, ...]
    by: tuple[str, ...]
    chunk_width: int | timedelta

    def scan(
        self,
        df: DataFrame,
        *,
        census: DataFrame | None = None,
        **measures: WindowMeasure,
    ) -> DataFrame:
        """Add one column to ``df`` for each measure.

        If no single chunk width suits both dense and sparse groups, pass a ``census``: a DataFrame
        with a similar distribution of keys and sort values that is cheap to count. Only hot keys
        are then chunked, each at least finely enough to spread it across the shuffle partitions.
        """
        chunk_keys = [*self.keys, _CHUNK]
        row_window = Window.partitionBy(*chunk_keys).orderBy(*self.by)
        summary_window = Window.partitionBy(*self.keys).orderBy(_CHUNK)
        sort_key = col(self.by[0]) if len(self.by) == 1 else struct(*self.by)
        state_cols = {name: f"_inherited_{name}" for name in measures}

        local_df = self._in_chunks(df, census).withColumns(
            {name: measure.local(row_window) for name, measure in measures.items()}
        )
        chunked_df = local_df.filter(all_not_null(_CHUNK))
        summary_df = chunked_df.groupBy(*chunk_keys).agg(
            *(
                measure.summary(col(name), sort_key).alias(name)
                for name, measure in measures.items()
            )
        )
        inherited_df = summary_df.select(
            *chunk_keys,
            *(
                measure.inherited(col(name), summary_window).alias(state_cols[name])
                for name, measure in measures.items()
            ),
        ).filter(
            greatest(lit(False), *(isnotnull(name) for name in state_cols.values()))
        )
        return local_df.join(inherited_df, chunk_keys, "left").select(
            *df.columns,
            *(
                measure.combined(col(name), col(state_cols[name])).alias(name)
                for name, measure in measures.items()
            ),
        )

    def _in_chunks(self, df: DataFrame, census: DataFrame | None) -> DataFrame:
        """Add a chunk id to each row. It is null for groups that are not split."""
        sort_key = col(self.by[0])
        width = self.chunk_width
        if isinstance(width, timedelta):
            sort_key = unix_micros(sort_key)
            width = to_micros(width)
        # Filter nulls up front. The join would otherwise infer these filters on its right side
        # only, preventing the two sides from reusing the same upstream scans and shuffles.
        if census is None:
            chunked_df = df.withColumn(_CHUNK, floor_div(sort_key, width))
            return chunked_df.filter(all_not_null(*self.keys, _CHUNK))

        non_null_df = df.filter(all_not_null(*self.keys))
        span = try_subtract(F.max(sort_key), F.min(sort_key)).alias(_SPAN)
        hot_keys = find_hot_keys(census, *self.keys, figures=[span])
        splits = col("pieces")
        key_width = least(
            floor_div(col(_SPAN), splits * CHUNKS_PER_SPLIT) + 1, lit(width)
        )
        chunk_id = when(splits > 1, floor_div(sort_key, key_width))
        return with_salt_counts(non_null_df, hot_keys).select(
            *df.columns, chunk_id.alias(_CHUNK)
        )


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _cumulative_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _unbounded_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def _or_zero(value: Column) -> Column:
    return coalesce(value, lit(0))


def _sum_since_reset(value: Column, is_reset: Column, window: WindowSpec) -> Column:
    total = F.sum(value).over(_cumulative_frame(window))
    total_before_reset = last(when(is_reset, total - value), ignorenulls=True)
    return total - _or_zero(total_before_reset.over(_cumulative_frame(window)))


@dataclass(frozen=True, eq=False)
class Previous:
    """The last non-null value before the current row."""

    value: Column

    def local(self, row_window: WindowSpec) -> Column:
        return last(self.value, ignorenulls=True).over(_preceding_frame(row_window))

    def summary(self, local: Column, sort_key: Column) -> Column:
        return max_by(self.value, when(self.value.isNotNull(), sort_key))

    def inherited(self, summary: Column, summary_window: WindowSpec) -> Column:
        return last(summary, ignorenulls=True).over(_preceding_frame(summary_window))

    def combined(self, local: Column, inherited: Column) -> Column:
        return coalesce(local, inherited)


@dataclass(frozen=True, eq=False)
class First:
    """The first value in the group. ``value`` must be non-null."""

    value: Column

    def local(self, row_window: WindowSpec) -> Column:
        return first(self.value).over(_cumulative_frame(row_window))

    def summary(self, local: Column, sort_key: Column) -> Column:
        return min_by(self.value, sort_key)

    def inherited(self, summary: Column, summary_window: WindowSpec) -> Column:
        return first(summary).over(_preceding_frame(summary_window))

    def combined(self, local: Column, inherited: Column) -> Column:
        return coalesce(inherited, local)


@dataclass(frozen=True, eq=False)
class RunningMax:
    """The cumulative maximum, including the current row and rows tied with it on the sort key.

    ``strictly_before`` excludes the row and its ties; it requires a single integer sort column.
    """

    value: Column
    strictly_before: bool = False

    def local(self, row_window: WindowSpec) -> Column:
        end = -1 if self.strictly_before else Window.currentRow
        return F.max(self.value).over(
            row_window.rangeBetween(Window.unboundedPreceding, end)
        )

    def summary(self, local: Column, sort_key: Column) -> Column:
        return F.max(self.value)

    def inherited(self, summary: Column, summary_window: WindowSpec) -> Column:
        return F.max(summary).over(_preceding_frame(summary_window))

    def combined(self, local: Column, inherited: Column) -> Column:
        return greatest(local, inherited)


@dataclass(frozen=True, eq=False)
class RunningSum:
    """The cumulative sum, including the current row. ``value`` must be non-null."""

    value: Column

    def local(self, row_window: WindowSpec) -> Column:
        return F.sum(self.value).over(_cumulative_frame(row_window))

    def summary(self, local: Column, sort_key: Column) -> Column:
        return F.sum(self.value)

    def inherited(self, summary: Column, summary_window: WindowSpec) -> Column:
        return F.sum(summary).over(_preceding_frame(summary_window))

    def combined(self, local: Column, inherited: Column) -> Column:
        return local + _or_zero(inherited)


class GroupTotal(RunningSum):
    """The sum over the row's entire group. ``value`` must be non-null."""

    def local(self, row_window: WindowSpec) -> Column:
        return F.sum(self.value).over(_unbounded_frame(row_window))

    def inherited(self, summary: Column, summary_window: WindowSpec) -> Column:
        other_chunks_sum = (
            F.sum(summary).over(_unbounded_frame(summary_window)) - summary
        )
        return when(other_chunks_sum != 0, other_chunks_sum)


@dataclass(frozen=True, eq=False)
class IncreasesSinceReset:
    """The number of increases in ``value`` since its last decrease. ``value`` must be non-null.

    The result is a struct of the count (``rises``) and whether this row increased (``rose``).
    ``head_start`` sets the initial count on the group's first row and must be null elsewhere.
    """

    value: Column
    head_start: Column

    def local(self, row_window: WindowSpec) -> Column:
        previous = lag(self.value).over(row_window)
        increased = self.value > previous
        decreased = (self.value < previous).eqNullSafe(True)
        increment = _or_zero(coalesce(self.head_start, increased.cast("bigint")))
        return struct(
            _sum_since_reset(increment, decreased, row_window).alias("rises"),
            increased.alias("rose"),
            bool_or(decreased).over(_cumulative_frame(row_window)).alias("fallen"),
            first(self.value).over(_cumulative_frame(row_window)).alias("first"),
            self.value.alias("last"),
        )

    def summary(self, local: Column, sort_key: Column) -> Column:
        return max_by(local, sort_key)

    def inherited(self, summary: Column, summary_window: WindowSpec) -> Column:
        previous = lag(summary["last"]).over(summary_window)
        increased = summary["first"] > previous
        decreased = summary["first"] < previous
        boundary_increment = _or_zero(increased.cast("bigint"))
        local_count = summary["rises"] + when(summary["fallen"], 0).otherwise(
            boundary_increment
        )
        prior_count = lag(
            _sum_since_reset(local_count, summary["fallen"] | decreased, summary_window)
        ).over(summary_window)
        count = when(decreased, 0).otherwise(prior_count + boundary_increment)
        return when(
            previous.isNotNull(), struct(count.alias("rises"), increased.alias("rose"))
        )

    def combined(self, local: Column, inherited: Column) -> Column:
        count = local["rises"] + when(local["fallen"], 0).otherwise(
            _or_zero(inherited["rises"])
        )
        increased = coalesce(local["rose"], inherited["rose"], lit(False))
        return struct(count.alias("rises"), increased.alias("rose"))


@dataclass(frozen=True, eq=False)
class StreakStart:
    """The ``position`` where the current run of equal labels began. ``label`` must be non-null."""

    label: Column
    position: Column

    def local(self, row_window: WindowSpec) -> Column:
        change_position = when(
            self.label != lag(self.label).over(row_window), self.position
        )
        return struct(
            F.max(change_position)
            .over(_cumulative_frame(row_window))
            .alias("last_change"),
            first(self.position)
            .over(_cumulative_frame(row_window))
            .alias("chunk_start"),
            first(self.label).over(_cumulative_frame(row_window)).alias("first_label"),
            self.label.alias("label"),
        )

    def summary(self, local: Column, sort_key: Column) -> Column:
        return max_by(local, sort_key)

    def inherited(self, summary: Column, summary_window: WindowSpec) -> Column:
        continues = summary["first_label"].eqNullSafe(
            lag(summary["label"]).over(summary_window)
        )
        last_start = coalesce(
            summary["last_change"], when(~continues, summary["chunk_start"])
        )
        return when(continues, F.max(last_start).over(_preceding_frame(summary_window)))

    def combined(self, local: Column, inherited: Column) -> Column:
        return coalesce(local["last_change"], inherited, local["chunk_start"])
