"""Time series forecasting jobs for aggregated case counts."""

from pyspark.sql import DataFrame, SparkSession

from panelcast.columns import TARGET
from panelcast.functions.numeric import round_for_ranking
from panelcast.models import forecasters
from panelcast.models.linear import Ridge
from panelcast.models.preprocessing import winsor_bounds
from panelcast.operators import metrics
from panelcast.operators.feature_tables import filter_trainable
from panelcast.operators.frames import add_columns, union_by_name
from panelcast.operators.outliers import clip_columns
from panelcast.operators.quantiles import Distributions
from panelcast.operators.selection import model_sort_key
from panelcast.operators.splits import split_dates
from panelcast.plans.inputs import load_training_data
from panelcast.sources.tables import read_reports
from panelcast.workspace import checkpoint


def seasonal_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the overall and per-country case series from trend and seasonality."""
    return forecasters.seasonal(_build_winsorized_series(read_reports(spark, data_dir)))


def autoregressive_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the overall and per-country case series using seasonal autoregression with order selection."""
    return forecasters.autoregressive(
        _build_winsorized_series(read_reports(spark, data_dir))
    )


def compare_series_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare both time series forecasters with row-level ridge predictions summed by series and date."""
    data = load_training_data(spark, data_dir)
    series = checkpoint(forecasters.build_case_series(data.rows, "y"))
    ridge_series = forecasters.build_case_series(
        Ridge().fit(data).predict(data.rows), "pred"
    ).withColumnRenamed("y", "pred")
    forecasts = {
        "seasonal": forecasters.seasonal(series),
        "autoregressive": forecasters.autoregressive(series),
        "ridge": split_dates(series, ("series",)).join(ridge_series, ["series", "ds"]),
    }
    holdout = union_by_name(
        df.filter("split <> 'train'").selectExpr(
            "series", f"'{name}' AS model", "split", "y", "pred"
        )
        for name, df in forecasts.items()
    )
    group_keys = ("series", "model")
    metrics_by_split = {"val": ("n", "mae", "rmse", "r2"), "test": ("n", "mae")}
    scorecard = metrics.pivot_splits(
        metrics.error_metrics(holdout, (*group_keys, "split")),
        metrics_by_split,
        group_keys,
    ).filter("val_n > 0")
    order_by = f"{round_for_ranking('val_mae')}, {model_sort_key(list(forecasts))}"
    ranked = add_columns(
        scorecard,
        {
            "selected": f"row_number() OVER (PARTITION BY series ORDER BY {order_by}) = 1"
        },
    )
    return ranked.selectExpr(
        *group_keys,
        "val_n AS n_val",
        "test_n AS n_test",
        "val_mae",
        "val_rmse",
        "val_r2",
        "selected",
        "if(selected, test_mae, NULL) AS test_mae",
    )


def _build_winsorized_series(reports: DataFrame) -> DataFrame:
    bounds = winsor_bounds(Distributions.of(reports, [TARGET]))
    return forecasters.build_case_series(
        clip_columns(filter_trainable(reports), bounds), TARGET
    )
