"""Time series features derived from earlier reports: lags, rolling statistics, changes and seasonal baselines.

Each group of features is a :class:`FeatureFamily`. :func:`add_history_features` computes any combination of them
with one shuffle::

    add_history_features(reports, PLACE_PANEL, lag_features([1, 7]), rolling([7, 30], ["mean", "std"]), seasonal_features())

Offsets and frame sizes are measured in rows, not days. A row with a missing case count still occupies a position
in the window but contributes no value.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from panelcast.columns import (
    COUNTRY,
    LOCATION_ID,
    ROW_ID,
    START_DATE,
    TARGET,
    lag_name,
    rolling_name,
)
from panelcast.functions.calendar import date_sort_key_nulls_last
from panelcast.functions.numeric import finite, or_zero, relative_change, smoothed_ratio
from panelcast.operators.frames import add_columns, alias_exprs
from panelcast.operators.series import (
    RunningAggregate,
    RunningLast,
    RunningMax,
    RunningSum,
    FrameEnd,
    add_window_columns,
)
from panelcast.operators.slices import PartitionLayout, Ordering

# Spark recomputes a sliding window aggregate for every row, so long frames are composed from these short blocks,
# fetched with ``lag``: frames of 7 to 365 rows cost 42 updates per row instead of 767. Unlike subtracting running
# sums, this loses no precision after a very large value.
_BLOCK_SIZES = (30, 7)

_BLOCK_AGGREGATES = {
    "count": "count",
    "sum": "sum",
    "max": "max",
    "variance": "var_pop",
}
_SEASONS = {"_month": "month", "_quarter": "quarter"}


@dataclass(frozen=True)
class PanelSpec:
    """Key, ordering and value columns of a panel of time series. Null dates sort last within each series."""

    keys: tuple[str, ...] = (LOCATION_ID,)
    date: str = START_DATE
    tie_breaker: str = ROW_ID
    value: str = TARGET

    @property
    def ordering(self) -> Ordering:
        return Ordering(self.keys, ("_day", self.tie_breaker))


PLACE_PANEL = PanelSpec()
COUNTRY_PANEL = PanelSpec(keys=(COUNTRY,))


@dataclass(frozen=True, order=True)
class BlockAggregate:
    """An aggregate over ``size`` consecutive rows, ending ``skip + 1`` rows before the current row."""

    figure: str
    size: int
    skip: int = 0

    @property
    def column(self) -> str:
        return f"_{self.figure}_{self.size}_{self.skip}"

    @property
    def nearest(self) -> BlockAggregate:
        return BlockAggregate(self.figure, self.size)


@dataclass(frozen=True)
class FeatureFamily:
    """SQL expressions for a group of related features, and the window columns they depend on.

    Expressions can reference the current row's finite case count as ``_y``, the count ``k`` rows back as
    ``_lag_k``, each block aggregate by its ``column`` and each running aggregate by its name.
    """

    columns: Mapping[str, str]
    offsets: Sequence[int] = ()
    blocks: Sequence[BlockAggregate] = ()
    running: Mapping[str, RunningAggregate] = field(default_factory=dict)


def add_history_features(
    reports: DataFrame,
    panel: PanelSpec,
    *families: FeatureFamily,
    layout: PartitionLayout | None = None,
) -> DataFrame:
    """Append the columns of the given feature families to every report."""
    offsets = sorted({offset for family in families for offset in family.offsets})
    blocks = sorted({block for family in families for block in family.blocks})
    running_aggs = {
        name: agg for family in families for name, agg in family.running.items()
    }

    def build_base_window_exprs(window: str) -> dict[str, str]:
        exprs = {
            f"_lag_{offset}": f"lag(_y, {offset}) OVER ({window})" for offset in offsets
        }
        for block in blocks:
            frame = f"ROWS BETWEEN {block.size} PRECEDING AND 1 PRECEDING"
            exprs[block.nearest.column] = (
                f"{_BLOCK_AGGREGATES[block.figure]}(_y) OVER ({window} {frame})"
            )
        return exprs

    def build_lagged_block_exprs(window: str) -> dict[str, str]:
        return {
            b.column: f"lag({b.nearest.column}, {b.skip}) OVER ({window})"
            for b in blocks
            if b.skip
        }

    input_exprs = {
        "_y": finite(f"double({panel.value})"),
        "_day": date_sort_key_nulls_last(panel.date),
        **{name: f"{date_part}({panel.date})" for name, date_part in _SEASONS.items()},
    }
    windowed_df = add_window_columns(
        add_columns(reports, input_exprs),
        panel.ordering,
        look_backs=(build_base_window_exprs, build_lagged_block_exprs),
        reach=max(
            [*offsets, *(block.skip + block.size for block in blocks)], default=0
        ),
        running=running_aggs,
        layout=layout,
    )
    feature_exprs = {
        name: sql for family in families for name, sql in family.columns.items()
    }
    return windowed_df.selectExpr(
        *(f"`{name}`" for name in reports.columns), *alias_exprs(feature_exprs)
    )


def lag_features(offsets: Sequence[int], fill: bool = True) -> FeatureFamily:
    """Define a lagged case count for each row offset. Missing values are 0 if ``fill`` is set, otherwise null."""
    exprs = {lag_name(offset): f"_lag_{offset}" for offset in offsets}
    return FeatureFamily(
        {name: or_zero(sql) if fill else sql for name, sql in exprs.items()},
        offsets=offsets,
    )


def previous_year_features(offset: int = 365) -> FeatureFamily:
    """Define the monthly and quarterly prior-year features. Both use the same lag, which assumes a daily series."""
    names = ("cases_same_month_prev_year", "cases_same_quarter_prev_year")
    return FeatureFamily(
        dict.fromkeys(names, or_zero(f"_lag_{offset}")), offsets=(offset,)
    )


def rolling(
    sizes: Sequence[int], statistics: Sequence[str] = ("mean", "sum", "max", "std")
) -> FeatureFamily:
    """Define rolling statistics over the preceding rows, excluding the current row.

    Mean, sum and max are null if the frame has no values. The sample standard deviation is 0 with fewer than two.
    """
    frames = [_RollingFrame(size) for size in sizes]
    exprs = {
        rolling_name(name, frame.size): frame.statistic(name)
        for frame in frames
        for name in statistics
    }
    return FeatureFamily(
        exprs, blocks=[block for frame in frames for block in frame.used]
    )


def moving_mean_diff_features(
    size_pairs: Iterable[tuple[int, int]] = ((7, 30), (30, 90))
) -> FeatureFamily:
    """Define the short moving mean minus the long one, in cases and as a percentage; 0 where undefined."""
    exprs, blocks = {}, []
    for short_size, long_size in size_pairs:
        short_frame = _RollingFrame(short_size)
        long_frame = _RollingFrame(long_size)
        name = f"cases_{short_size}d_vs_{long_size}d"
        diff_expr = f"({short_frame.mean()} - {long_frame.mean()})"
        exprs[name] = or_zero(diff_expr)
        exprs[f"{name}_pct"] = or_zero(
            smoothed_ratio(f"100 * {diff_expr}", long_frame.mean())
        )
        blocks += [*short_frame.used, *long_frame.used]
    return FeatureFamily(exprs, blocks=blocks)


def change_features() -> FeatureFamily:
    """Define changes from the lag-1 and lag-2 case counts. The relative change forward-fills missing counts."""
    exprs = {
        "cases_wow_change": relative_change("coalesce(_y, _last_known)", "_last_known"),
        "cases_wow_abs_change": or_zero("_y - _lag_1"),
        "cases_acceleration": or_zero("_y - _lag_2"),
    }
    return FeatureFamily(
        exprs,
        offsets=(1, 2),
        running={"_last_known": RunningLast("_y", FrameEnd.BEFORE)},
    )


def seasonal_features() -> FeatureFamily:
    """Define the mean and max of earlier reports in the same calendar month, and the current count's ratio to that mean."""
    monthly_mean = _seasonal_mean_feature("historical_monthly_avg", "_month")
    exprs = {
        **monthly_mean.columns,
        "historical_monthly_max": or_zero("nvl2(_month, _month_max, NULL)"),
        "cases_to_historical_monthly_avg": or_zero(
            smoothed_ratio("_y", monthly_mean.columns["historical_monthly_avg"])
        ),
    }
    return FeatureFamily(
        exprs,
        running={
            **monthly_mean.running,
            "_month_max": RunningMax("_y", FrameEnd.BEFORE, ("_month",)),
        },
    )


def quarterly_features() -> FeatureFamily:
    """Define the mean of all earlier reports in the same calendar quarter, across years."""
    return _seasonal_mean_feature("historical_quarterly_avg", "_quarter")


def cumulative_features() -> FeatureFamily:
    """Define the running total and mean, including the current row. The total is null where the case count is missing."""
    exprs = {
        "location_total_cases": "nvl2(_y, _total, NULL)",
        "location_avg_cases": "try_divide(_total, _counted)",
    }
    return FeatureFamily(
        exprs,
        running={
            "_total": RunningSum("_y"),
            "_counted": RunningSum("nvl2(_y, 1L, 0L)"),
        },
    )


def _seasonal_mean_feature(name: str, season_column: str) -> FeatureFamily:
    running_aggs = {
        f"{season_column}_total": RunningSum("_y", FrameEnd.BEFORE, (season_column,)),
        f"{season_column}_counted": RunningSum(
            "nvl2(_y, 1L, 0L)", FrameEnd.BEFORE, (season_column,)
        ),
    }
    mean_expr = f"nvl2({season_column}, try_divide({season_column}_total, {season_column}_counted), NULL)"
    return FeatureFamily({name: or_zero(mean_expr)}, running=running_aggs)


class _RollingFrame:
    """Builds SQL statistics over the previous ``size`` rows from block aggregates. ``used`` tracks the blocks referenced."""

    def __init__(self, size: int) -> None:
        self.size = size
        self.used: set[BlockAggregate] = set()
        self._tiles: list[tuple[int, int]] = []
        offset = 0
        while offset < size:
            block_size = next(
                (
                    block_size
                    for block_size in _BLOCK_SIZES
                    if block_size <= size - offset
                ),
                size - offset,
            )
            self._tiles.append((block_size, offset))
            offset += block_size

    def statistic(self, name: str) -> str:
        return {"mean": self.mean, "sum": self.sum, "max": self.max, "std": self.std}[
            name
        ]()

    def mean(self) -> str:
        return f"try_divide({self._added('sum')}, {self._added('count')})"

    def sum(self) -> str:
        return f"if({self._added('count')} > 0, {self._added('sum')}, NULL)"

    def max(self) -> str:
        return f"greatest({', '.join(self._columns('max'))}, NULL)"

    def std(self) -> str:
        """Combine per-block variances into the sample standard deviation (Chan, Golub and LeVeque 1983)."""
        squared_deviations = []
        for count, total, variance in zip(
            *map(self._columns, ("count", "sum", "variance"))
        ):
            mean_diff = f"(try_divide({total}, {count}) - {self.mean()})"
            squared_deviations.append(
                or_zero(f"{count} * ({variance} + {mean_diff} * {mean_diff})")
            )
        return f"sqrt(({' + '.join(squared_deviations)}) / greatest({self._added('count')} - 1, 1))"

    def _columns(self, agg_name: str) -> list[str]:
        blocks = [
            BlockAggregate(agg_name, block_size, offset)
            for block_size, offset in self._tiles
        ]
        self.used.update(blocks)
        return [block.column for block in blocks]

    def _added(self, agg_name: str) -> str:
        return f"({' + '.join(map(or_zero, self._columns(agg_name)))})"
