"""Data quality checks on training data before capping and scaling."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from panelcast.columns import START_DATE
from panelcast.functions.literals import double
from panelcast.functions.numeric import finite, is_infinite
from panelcast.models.preprocessing import CAP_THRESHOLD, TrainingData, fit_caps
from panelcast.operators.frames import (
    add_columns,
    aggregate,
    slot_lookup_sql,
    melt,
    restore_column_names,
)


def summarise_splits(
    df: DataFrame, extra_aggs: Mapping[str, str] | None = None
) -> DataFrame:
    """Return the row count, percentage of rows and date range of each split, plus any ``extra_aggs``."""
    aggs = {
        "first_date": f"min({START_DATE})",
        "last_date": f"max({START_DATE})",
        **(extra_aggs or {}),
    }
    splits = aggregate(df, ("split",), {"n_rows": "count(*)", **aggs})
    return splits.selectExpr(
        "split", "n_rows", "100D * n_rows / sum(n_rows) OVER () AS share_pct", *aggs
    )


def audit_splits(data: TrainingData) -> DataFrame:
    """Summarise each split, including its count of infinite feature values and its maximum finite absolute value."""
    feature_exprs = [data.preprocessing.winsorized(name) for name in data.features]
    row_stats = data.preprocessing.add_codes(data.table).selectExpr(
        "split",
        START_DATE,
        f"{' + '.join(f'int({is_infinite(expr)})' for expr in feature_exprs)} AS infinite",
        f"greatest({', '.join(finite(f'abs({expr})', '0D') for expr in feature_exprs)}) AS largest",
    )
    return summarise_splits(
        row_stats, {"n_infinite": "sum(infinite)", "max_abs": "max(largest)"}
    )


def cap_report(unscaled: TrainingData, tolerance: float = 1e-6) -> DataFrame:
    """Return each feature's caps, maximum absolute value and the number of rows the caps would clip."""
    caps = fit_caps(unscaled)
    features = unscaled.features
    lower, upper = (
        slot_lookup_sql(caps.get(name, (None, None))[side] for name in features)
        for side in (0, 1)
    )
    aggs = {
        "lower_cap": lower,
        "upper_cap": upper,
        "max_abs": "max(abs(value))",
        "n_beyond": f"count_if(greatest({lower} - value, value - {upper}) > {double(tolerance)})",
    }
    report = restore_column_names(
        aggregate(melt(unscaled.rows, features), ("slot",), aggs), features
    )
    caps_apply = f"(max(max_abs) OVER () > {double(CAP_THRESHOLD)}) IS TRUE"
    return add_columns(
        report.fillna(0, subset=["n_beyond"]), {"caps_apply": caps_apply}
    )
