"""Exact window functions over series of any length.

A standard window processes each series in a single task. :func:`add_window_columns` does the same when all series
are short. Long series are split into slices that run in parallel, each with the context it needs from earlier slices:

* for lags and sliding frames, overlap rows copied from the end of the previous slice;
* for running aggregates, the partial aggregates of all preceding slices.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from enum import Enum

from pyspark.sql import DataFrame

from panelcast.operators.frames import add_columns, aggregate, last_rows, with_columns
from panelcast.operators.lookup import left_join
from panelcast.operators.slices import (
    IS_SLICED,
    SLICE,
    PartitionLayout,
    Ordering,
    slice_long_series,
    hash_sample,
)
from panelcast.workspace import checkpoint, checkpoint_with_metrics

# Maps a window specification, ``PARTITION BY ... ORDER BY ...``, to named column expressions over that window.
LookBack = Callable[[str], Mapping[str, str]]

# The overlap may contain more rows than the windows need, up to about this fraction of a slice.
_LEAD_IN_SHARE = 0.005


class FrameEnd(Enum):
    """The upper bound of a running aggregate's window frame, as SQL."""

    BEFORE = "1 PRECEDING"
    THROUGH = "CURRENT ROW"
    WHOLE = "UNBOUNDED FOLLOWING"


@dataclass(frozen=True)
class RunningAggregate(ABC):
    """A cumulative aggregate over a series. Nulls are ignored; the result is null if there are no non-null values.

    ``within`` further partitions the window by low-cardinality columns, such as the month.
    """

    value: str
    span: FrameEnd = FrameEnd.THROUGH
    within: tuple[str, ...] = ()

    def over_rows(self) -> str:
        """Return the aggregate expression to apply over the sorted rows of a slice."""
        return self.over_slices(self.value)

    def of_slice(self, position: str) -> str:
        """Return the expression that computes a slice's partial aggregate from its unsorted rows."""
        return self.over_rows()

    @abstractmethod
    def over_slices(self, partial_agg: str) -> str:
        """Return the expression that combines the partial aggregates of multiple slices."""

    @abstractmethod
    def merge(self, carry: str, local_agg: str) -> str:
        """Return the expression that merges the aggregate carried from other slices with the slice-local result."""


class RunningSum(RunningAggregate):
    def over_slices(self, partial_agg: str) -> str:
        return f"sum({partial_agg})"

    def merge(self, carry: str, local_agg: str) -> str:
        return f"coalesce({carry} + {local_agg}, {local_agg}, {carry})"


class RunningMax(RunningAggregate):
    def over_slices(self, partial_agg: str) -> str:
        return f"max({partial_agg})"

    def merge(self, carry: str, local_agg: str) -> str:
        return f"greatest({carry}, {local_agg})"


class RunningLast(RunningAggregate):
    def over_rows(self) -> str:
        return f"last({self.value}, true)"

    def of_slice(self, position: str) -> str:
        return f"max(struct({position} AS at, {self.value} AS value)) FILTER (WHERE {self.value} IS NOT NULL)"

    def over_slices(self, partial_agg: str) -> str:
        return f"max({partial_agg})"

    def merge(self, carry: str, local_agg: str) -> str:
        return f"coalesce({local_agg}, {carry}.value)"


def add_window_columns(
    df: DataFrame,
    ordering: Ordering,
    look_backs: Sequence[LookBack] = (),
    reach: int = 0,
    running: Mapping[str, RunningAggregate] | None = None,
    layout: PartitionLayout | None = None,
) -> DataFrame:
    """Add window columns to every row, using a single shuffle of the table.

    ``look_backs`` are applied in order and may depend on earlier ones, but their combined lookback must not exceed
    ``reach`` rows. ``df`` is scanned more than once, so checkpoint it first if it is expensive to compute. Passing a
    precomputed ``layout`` for the same series saves one scan.
    """
    running = running or {}
    layout = layout or PartitionLayout.of(df, ordering)
    if not layout.slice_rows:
        return _add_windows(
            layout.shuffle(df, ordering.keys), ordering, look_backs, running
        )

    sliced = slice_long_series(df, ordering, layout.slice_rows, min_rows=reach)
    by_slice = Ordering((*ordering.keys, SLICE), ordering.order)
    # Checkpoint the long series when both the overlap and the partial aggregates need them, to avoid a second scan.
    long_series = (
        checkpoint(sliced.filter(IS_SLICED))
        if reach and running
        else sliced.filter(IS_SLICED)
    )
    padded = layout.shuffle(
        _add_overlap_rows(sliced, long_series, by_slice, reach, layout.slice_rows),
        by_slice.keys,
    )
    local_aggs = {
        name: replace(agg, value=f"if(_lead_in, NULL, {agg.value})")
        for name, agg in running.items()
    }
    windowed = _add_windows(padded, by_slice, look_backs, local_aggs).filter(
        "NOT _lead_in"
    )
    if running:
        windowed = _merge_slice_aggregates(windowed, long_series, ordering, running)
    return windowed.drop(SLICE, IS_SLICED, "_lead_in")


def number_rows(
    df: DataFrame, ordering: Ordering, number: str, size: str | None = None
) -> DataFrame:
    """Add a 1-based row number per series as ``number`` and, optionally, the series' row count as ``size``."""
    running = {number: RunningSum("1L")}
    if size:
        running[size] = RunningSum("1L", FrameEnd.WHOLE)
    return add_window_columns(df, ordering, running=running)


def number_rows_globally(df: DataFrame, order: Sequence[str], number: str) -> DataFrame:
    """Add a global 1-based row number to an aggregated table of any size."""
    keyed, observed = checkpoint_with_metrics(
        add_columns(df, {"_all": "0"}), n="count(*)"
    )
    return number_rows(
        keyed, Ordering(("_all",), tuple(order), observed["n"]), number
    ).drop("_all")


def _add_windows(
    df: DataFrame,
    ordering: Ordering,
    look_backs: Sequence[LookBack],
    running: Mapping[str, RunningAggregate],
) -> DataFrame:
    # Aggregates with ``within`` need a separate sort, so compute them first, while the rows are still narrow.
    running_exprs = {
        name: f"{agg.over_rows()} OVER ({ordering.window(*agg.within)} "
        f"ROWS BETWEEN UNBOUNDED PRECEDING AND {agg.span.value})"
        for name, agg in sorted(
            running.items(), key=lambda item: item[1].within, reverse=True
        )
    }
    df = add_columns(df, running_exprs)
    for look_back in look_backs:
        df = add_columns(df, look_back(ordering.window()))
    return df


def _add_overlap_rows(
    sliced: DataFrame, cut: DataFrame, by_slice: Ordering, reach: int, slice_rows: int
) -> DataFrame:
    """Copy the last rows of each slice to the start of the next slice, flagged with ``_lead_in``.

    The overlap starts at the earliest of the last ``reach`` sampled rows, so it contains at least that many rows and
    only the sample's sort keys need sorting. A slice with fewer sampled rows is copied in full.
    """
    if not reach:
        return add_columns(sliced, {"_lead_in": "false"})
    sample = hash_sample(
        cut, by_slice, max(1, int(_LEAD_IN_SHARE * slice_rows / reach))
    )
    tails = last_rows(sample, by_slice.keys, by_slice.order, reach)
    tail_starts = aggregate(
        tails,
        by_slice.keys,
        {"_tail_start": f"if(count(*) = {reach}, min({by_slice.position}), NULL)"},
    )
    is_copied = (
        f"{IS_SLICED} AND (_tail_start IS NULL OR {by_slice.position} >= _tail_start)"
    )
    overlap_flags = f"explode(if({is_copied}, array(false, true), array(false)))"
    exploded = add_columns(
        left_join(sliced, tail_starts, by_slice.keys, broadcast=True),
        {"_lead_in": overlap_flags},
    )
    return with_columns(exploded, {SLICE: f"{SLICE} + int(_lead_in)"}).drop(
        "_tail_start"
    )


def _merge_slice_aggregates(
    windowed: DataFrame,
    cut: DataFrame,
    ordering: Ordering,
    running: Mapping[str, RunningAggregate],
) -> DataFrame:
    """Merge the partial aggregates of the other slices into each slice's running aggregates.

    The partial aggregates are safe to broadcast: the slice count is bounded and ``within`` has low cardinality.
    """
    within = sorted({name for agg in running.values() for name in agg.within})
    join_keys = (*ordering.keys, SLICE, *within)
    slice_order = Ordering(ordering.keys, (SLICE,))
    partial_aggs = {}
    carry_exprs = {}
    merge_exprs = {}
    for name, agg in running.items():
        carry_col = f"_carried_{name}"
        is_unbounded = agg.span is FrameEnd.WHOLE
        partial_aggs[carry_col] = agg.of_slice(ordering.position)
        carry_exprs[carry_col] = (
            f"{agg.over_slices(carry_col)} OVER ({slice_order.window(*agg.within)} "
            f"RANGE BETWEEN UNBOUNDED PRECEDING AND {(FrameEnd.WHOLE if is_unbounded else FrameEnd.BEFORE).value})"
        )
        merge_exprs[name] = agg.merge(
            carry_col, f"if({IS_SLICED}, NULL, {name})" if is_unbounded else name
        )
    carry_df = with_columns(aggregate(cut, join_keys, partial_aggs), carry_exprs)
    return with_columns(
        left_join(windowed, carry_df, join_keys, broadcast=True), merge_exprs
    ).drop(*carry_exprs)
