"""Exact percentiles using a distributed sort, and approximate percentiles using sketches.

Spark's built-in ``percentile`` collects all distinct values of a group in one buffer. This module instead ranks values
with :func:`~panelcast.operators.series.add_window_columns`, which splits large groups, and then computes each
percentile as a regular aggregate over the ranked rows.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame

from panelcast.functions.literals import double
from panelcast.functions.numeric import is_finite
from panelcast.operators.frames import aggregate, melt, restore_column_names
from panelcast.operators.lookup import left_join
from panelcast.operators.series import RunningSum, FrameEnd, add_window_columns
from panelcast.operators.slices import Ordering
from panelcast.workspace import checkpoint_with_metrics

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}


def rank_values(df: DataFrame, ordering: Ordering, weight: str = "1L") -> DataFrame:
    """Add the cumulative and total weights that :func:`percentile` requires.

    The first sort column must be the value, which must not be null.
    """
    return add_window_columns(
        df,
        ordering,
        running={
            "_through": RunningSum(weight),
            "_size": RunningSum(weight, FrameEnd.WHOLE),
        },
    )


def percentile(value_col: str, fraction: float) -> str:
    """Build an aggregate over ranked rows that interpolates linearly at zero-based position ``fraction * (n - 1)``."""
    lower, upper, interp_weight = _percentile_bracket_sql(value_col, fraction)
    return f"if({lower} = {upper}, {lower}, {lower} + ({upper} - {lower}) * {interp_weight})"


def _percentile_bracket_sql(value_col: str, fraction: float) -> tuple[str, str, str]:
    position = f"({double(fraction)} * (_size - 1))"
    lower, upper = (
        f"min(if(_through > {round_fn}({position}), {value_col}, NULL))"
        for round_fn in ("floor", "ceil")
    )
    return lower, upper, f"max({position} - floor({position}))"


class PercentileBracket(NamedTuple):
    """The two adjacent values that bracket a percentile, and the interpolation weight between them."""

    below: float
    above: float
    share: float

    def percentile(
        self, clip_bounds: tuple[float, float] = (-math.inf, math.inf)
    ) -> float:
        """Interpolate the percentile of the clipped column. Clipping preserves order, so the same bracket applies."""
        clip_min, clip_max = clip_bounds
        lower, upper = (
            min(max(value, clip_min), clip_max) for value in (self.below, self.above)
        )
        return lower if lower == upper else lower + (upper - lower) * self.share


@dataclass(frozen=True)
class Distributions:
    """Value counts for a set of columns, stored as ``(slot, value, weight)`` rows, including nulls.

    The table is scanned once, with partial aggregation before the shuffle. All exact statistics derive from the counts.
    """

    counts: DataFrame
    columns: tuple[str, ...]
    n_counts: int

    @classmethod
    def of(
        cls, df: DataFrame, columns: Sequence[str], counted_as: str = "value"
    ) -> Distributions:
        """Count each column's values, optionally mapped by ``counted_as``, an expression of ``slot`` and ``value``."""
        melted = melt(df, columns).selectExpr("slot", f"{counted_as} AS value")
        value_counts = aggregate(melted, ("slot", "value"), {"weight": "count(*)"})
        counts, observed = checkpoint_with_metrics(value_counts, n="count(*)")
        return cls(counts, tuple(columns), observed["n"])

    @property
    def values(self) -> DataFrame:
        return self.counts.filter("value IS NOT NULL")

    def ranked(self) -> DataFrame:
        return rank_values(
            self.values, Ordering(("slot",), ("value",), self.n_counts), "weight"
        )

    def percentiles(self, fractions: Mapping[str, float]) -> DataFrame:
        """Return one row per slot that has non-null values, with one percentile column per fraction."""
        agg_exprs = {
            name: percentile("value", fraction) for name, fraction in fractions.items()
        }
        return aggregate(self.ranked(), ("slot",), agg_exprs)

    def brackets(
        self, fractions: Sequence[float]
    ) -> dict[str, list[PercentileBracket]]:
        """Collect one bracket per fraction for every column that has non-null values."""
        agg_exprs = {
            f"at{i}": f"struct({', '.join(_percentile_bracket_sql('value', fraction))})"
            for i, fraction in enumerate(fractions)
        }
        rows = sorted(aggregate(self.ranked(), ("slot",), agg_exprs).collect())
        return {
            self.columns[slot]: [PercentileBracket(*bracket) for bracket in brackets]
            for slot, *brackets in rows
        }

    def moments(self) -> DataFrame:
        """Return each slot's ``n``, min, max, mean and central moments ``m2`` and ``m3`` (normalized by ``n``).

        Deviations are computed in a second pass. A constant column uses its value as the mean to avoid rounding error.
        """
        mean_expr = (
            "if(min(value) = max(value), min(value), sum(value * weight) / sum(weight))"
        )
        agg_exprs = {
            "n": "sum(weight)",
            "min_value": "min(value)",
            "max_value": "max(value)",
            "mean": "max(_mean)",
            **{
                f"m{power}": f"sum(power(value - _mean, {power}) * weight) / sum(weight)"
                for power in (2, 3)
            },
        }
        with_mean = join_column_stats(
            self.values, aggregate(self.values, ("slot",), {"_mean": mean_expr})
        )
        return aggregate(with_mean, ("slot",), agg_exprs)

    def by_column(self, slot_stats: DataFrame) -> DataFrame:
        """Map slots to column names in ``feature``, adding a row of nulls for each column without statistics."""
        return restore_column_names(slot_stats, self.columns)


def join_column_stats(melted: DataFrame, slot_stats: DataFrame) -> DataFrame:
    """Join each column's statistics to its values. The statistics have one row per column, so they are broadcast."""
    return left_join(melted, slot_stats, ("slot",), broadcast=True)


def approx_quantiles(
    df: DataFrame, columns: Sequence[str], permilles: Sequence[int], rank_error: float
) -> DataFrame:
    """Estimate quantiles of the finite values in a single scan, using fixed memory and shuffling only sketches."""
    fractions = ", ".join(double(permille / 1000) for permille in permilles)
    # Reserve half of the error budget for merging sketches across tasks.
    sketch_expr = (
        f"percentile_approx(value, array({fractions}), {round(2 / rank_error)})"
    )
    finite_values = melt(df, columns).filter(is_finite("value"))
    slot_stats = aggregate(
        finite_values, ("slot",), {"n": "count(*)", "estimate": sketch_expr}
    )
    slot_stats = slot_stats.selectExpr(
        "*", f"array({', '.join(map(str, permilles))}) AS permille"
    )
    estimates = restore_column_names(slot_stats, columns).selectExpr(
        "feature", "n", "inline(arrays_zip(permille, estimate))"
    )
    return estimates.select("feature", "permille", "n", "estimate")
