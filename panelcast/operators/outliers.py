"""Per-column outlier detection, clipping and log transforms."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame

from panelcast.functions.literals import double
from panelcast.functions.numeric import clip, finite, or_zero
from panelcast.operators.frames import (
    add_columns,
    aggregate,
    slot_lookup_sql,
    with_columns,
)
from panelcast.operators.quantiles import QUARTILES, Distributions, join_column_stats

# Lower and upper bound per column.
Bounds = Mapping[str, tuple[float, float]]

WINSOR_QUANTILES = (0.01, 0.99)

_PIVOT_SAMPLE_ROWS = 4000
_PIVOT_MARGIN = 0.005


def iqr_bounds(distributions: Distributions, factor: float = 1.5) -> DataFrame:
    """Return the quartiles and the bounds ``q1 - factor * IQR`` and ``q3 + factor * IQR`` for each slot."""
    margin_expr = f"{double(factor)} * (q3 - q1)"
    quartiles = distributions.percentiles(QUARTILES)
    return add_columns(
        quartiles,
        {"lower_bound": f"q1 - {margin_expr}", "upper_bound": f"q3 + {margin_expr}"},
    )


def iqr_outliers(distributions: Distributions, factor: float = 1.5) -> DataFrame:
    """Count the values in each column that fall strictly outside its IQR bounds."""
    bounds = iqr_bounds(distributions, factor).drop("median")
    return _count_outliers(
        distributions, bounds, "value < lower_bound OR value > upper_bound"
    )


def zscore_outliers(distributions: Distributions, threshold: float = 3.0) -> DataFrame:
    """Count the values in each column more than ``threshold`` population standard deviations from its mean."""
    column_stats = distributions.moments().selectExpr("slot", "mean", "sqrt(m2) AS std")
    return _count_outliers(
        distributions, column_stats, f"abs(value - mean) > {double(threshold)} * std"
    )


def percentile_bounds(
    distributions: Distributions,
    quantiles: tuple[float, float] = WINSOR_QUANTILES,
    twice: Sequence[str] = (),
) -> Bounds:
    """Return the exact lower and upper percentiles of every non-empty column.

    For columns in ``twice``, the percentiles are recomputed after clipping the values to the initial bounds.
    """
    bounds = {}
    for name, (lower, upper) in distributions.brackets(quantiles).items():
        initial_bounds = lower.percentile(), upper.percentile()
        bounds[name] = (
            (lower.percentile(initial_bounds), upper.percentile(initial_bounds))
            if name in twice
            else initial_bounds
        )
    return bounds


def tail_bounds(
    df: DataFrame, n_rows: int, columns: Sequence[str], quantiles: tuple[float, float]
) -> Bounds:
    """Return exact lower and upper tail percentiles without shuffling the values between them.

    Two pivots per column are estimated from a sample. Values between them are collapsed into one bucket, which
    preserves the ranks in the tails. If a percentile depends on that bucket, the column is recomputed in full.
    """
    sample_df = df.sample(min(1.0, _PIVOT_SAMPLE_ROWS / max(n_rows, 1)), seed=0)
    pivot_quantiles = (quantiles[0] + _PIVOT_MARGIN, quantiles[1] - _PIVOT_MARGIN)
    pivots = percentile_bounds(Distributions.of(sample_df, columns), pivot_quantiles)
    low_pivot, high_pivot = (
        slot_lookup_sql(pivots.get(name, (None, None))[side] for name in columns)
        for side in (0, 1)
    )
    bucket_expr = f"if(value > {low_pivot} AND value < {high_pivot}, {low_pivot} / 2 + {high_pivot} / 2, value)"

    bounds, fallback_columns = {}, []
    for name, (lower, upper) in (
        Distributions.of(df, columns, counted_as=bucket_expr)
        .brackets(quantiles)
        .items()
    ):
        bounds[name] = lower.percentile(), upper.percentile()
        bracket_values = (lower.below, lower.above, upper.below, upper.above)
        if name in pivots and any(
            pivots[name][0] < value < pivots[name][1] for value in bracket_values
        ):
            fallback_columns.append(name)
    if fallback_columns:
        bounds.update(
            percentile_bounds(Distributions.of(df, fallback_columns), quantiles)
        )
    return bounds


def clip_columns(df: DataFrame, bounds: Bounds) -> DataFrame:
    """Clip each column to its bounds, skipping columns not in ``df``. Nulls are preserved."""
    existing = set(df.columns)
    return with_columns(
        df,
        {
            name: clip(name, *map(double, limits))
            for name, limits in bounds.items()
            if name in existing
        },
    )


def add_log_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Add ``<column>_log`` = ln(1 + x), or null where the result is not finite."""
    return add_columns(
        df, {f"{name}_log": f"log1p({finite(name)})" for name in columns}
    )


def _count_outliers(
    distributions: Distributions, column_stats: DataFrame, outlier_condition: str
) -> DataFrame:
    count_expr = or_zero(f"sum(weight) FILTER (WHERE {outlier_condition})")
    agg_exprs = {
        **{name: f"max({name})" for name in column_stats.columns if name != "slot"},
        "n_outliers": count_expr,
        "outlier_pct": f"100D * {count_expr} / sum(weight)",
    }
    outlier_counts = aggregate(
        join_column_stats(distributions.counts, column_stats), ("slot",), agg_exprs
    )
    return distributions.by_column(outlier_counts).fillna(
        0, subset=["n_outliers", "outlier_pct"]
    )
