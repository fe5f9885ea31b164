"""Evaluation metrics over a long-format predictions table.

The table has one row per run, model and report: ``run_id``, ``model``, ``split``, ``row_id``, ``report_date``,
the label ``y`` and the prediction ``pred``. A single grouped aggregation scores all runs, models and splits.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from panelcast.columns import ROW_ID
from panelcast.functions.literals import text, texts
from panelcast.functions.numeric import is_finite, or_zero, smoothed_ratio
from panelcast.operators.frames import add_columns, aggregate
from panelcast.operators.quantiles import percentile, rank_values
from panelcast.operators.series import add_window_columns
from panelcast.operators.slices import Ordering

RUN_ID = "run_id"
BY_MODEL = (RUN_ID, "model")
BY_SPLIT = (*BY_MODEL, "split")
TIME_ORDER = ("report_date", ROW_ID)

IS_SCORABLE = f"{is_finite('y')} AND {is_finite('pred')}"

_MEAN_SQUARED_ERROR = "avg((y - pred) * (y - pred))"

# With a constant label, R-squared is 1 for a perfect fit and 0 otherwise.
ERROR_METRIC_EXPRS = {
    "n": "count(*)",
    "mae": "avg(abs(y - pred))",
    "rmse": f"sqrt({_MEAN_SQUARED_ERROR})",
    "mape": f"100 * avg(abs({smoothed_ratio('y - pred', 'y')}))",
    "r2": f"if(min(y) = max(y), double(max(abs(y - pred)) = 0), 1 - try_divide({_MEAN_SQUARED_ERROR}, var_pop(y)))",
}

# Directional accuracy treats no change as a decrease. The MASE epsilon avoids division by zero on a constant series.
SERIES_METRIC_EXPRS = {
    "n": "count(*)",
    "directional_accuracy": or_zero(
        "100 * avg(double((y > _previous_y) = (pred > _previous_pred)))"
    ),
    "bias": "avg(pred - y)",
    "mase": "avg(abs(y - pred)) / (avg(abs(y - _previous_y)) + 1e-10D)",
}


def filter_scorable(predictions: DataFrame) -> DataFrame:
    """Drop duplicates and rows without a finite label or prediction. The metrics assume this has been applied."""
    return predictions.filter(IS_SCORABLE).distinct()


def pivot_models(
    predictions: DataFrame, column_sources: Mapping[str, tuple[str, str]]
) -> DataFrame:
    """Pivot to one row per run and report. ``column_sources`` maps each output column to a ``(model, value)`` pair.

    Missing models produce nulls. A single shuffle both aligns the models and deduplicates rows.
    """
    agg_exprs = {
        name: f"max({value}) FILTER (WHERE model = {text(model)})"
        for name, (model, value) in column_sources.items()
    }
    models = sorted({model for model, _ in column_sources.values()})
    return aggregate(
        predictions.filter(f"model IN ({texts(models)})"), (RUN_ID, ROW_ID), agg_exprs
    )


def error_metrics(predictions: DataFrame, keys: Sequence[str] = BY_SPLIT) -> DataFrame:
    """Compute the order-independent metrics: ``n``, ``mae``, ``rmse``, ``mape`` and ``r2``."""
    return aggregate(predictions, keys, ERROR_METRIC_EXPRS)


def rank_errors(predictions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``abs_error`` and rank it within each group for computing exact percentiles."""
    errors = add_columns(predictions, {"abs_error": "abs(y - pred)"})
    return rank_values(errors, Ordering(tuple(keys), ("abs_error", ROW_ID)))


def regression_metrics(
    predictions: DataFrame, keys: Sequence[str] = BY_SPLIT
) -> DataFrame:
    """Compute the error metrics and the exact median absolute error."""
    return aggregate(
        rank_errors(predictions, keys),
        keys,
        {**ERROR_METRIC_EXPRS, "median_ae": percentile("abs_error", 0.5)},
    )


def series_metrics(
    predictions: DataFrame,
    keys: Sequence[str] = BY_SPLIT,
    metric_exprs: Mapping[str, str] = SERIES_METRIC_EXPRS,
) -> DataFrame:
    """Lag labels and predictions in time order within each group, then compute directional accuracy, bias and MASE."""

    def build_lag_exprs(window: str) -> dict[str, str]:
        return {
            f"_previous_{name}": f"lag({name}) OVER ({window})"
            for name in ("y", "pred")
        }

    return aggregate(
        add_window_columns(
            predictions, Ordering(tuple(keys), TIME_ORDER), (build_lag_exprs,), reach=1
        ),
        keys,
        metric_exprs,
    )


def all_metrics(predictions: DataFrame, keys: Sequence[str] = BY_SPLIT) -> DataFrame:
    """Compute the error metrics and time series metrics in a single pass."""
    return series_metrics(
        predictions, keys, {**ERROR_METRIC_EXPRS, **SERIES_METRIC_EXPRS}
    )


def pivot_splits(
    metrics: DataFrame,
    metrics_by_split: Mapping[str, Sequence[str]],
    keys: Sequence[str] = BY_MODEL,
) -> DataFrame:
    """Pivot per-split rows into columns such as ``val_mae`` for the metrics listed in ``metrics_by_split``."""
    agg_exprs = {
        f"{split}_{name}": f"max({name}) FILTER (WHERE split = '{split}')"
        for split, names in metrics_by_split.items()
        for name in names
    }
    return aggregate(metrics, keys, agg_exprs)
