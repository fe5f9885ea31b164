"""Fit and evaluate ridge models by group: one per backtest year, or one per area."""

from collections.abc import Sequence
from dataclasses import replace
from itertools import pairwise

import numpy as np
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame

from panelcast.columns import (
    COUNTRY,
    CURATED_FEATURES,
    LEAKING_FEATURES,
    REGION,
    START_DATE,
    TARGET,
    lag_name,
)
from panelcast.models import linear
from panelcast.models.linear import (
    Ridge,
    coefficient_names,
    prediction_sql,
    array_prediction_sql,
)
from panelcast.models.preprocessing import TrainingData, feature_vector
from panelcast.operators.feature_tables import filter_trainable
from panelcast.operators.frames import (
    add_columns,
    aggregate,
    break_codegen_stage,
    replace_non_finite,
)
from panelcast.operators.lookup import LookupTable, left_join
from panelcast.operators.metrics import error_metrics
from panelcast.session import run_concurrently
from panelcast.sources.tables import to_ddl

PAST_FEATURES = tuple(name for name in CURATED_FEATURES if name not in LEAKING_FEATURES)
NAIVE_FORECASTS = {
    "last_report": lag_name(1),
    "seasonal_mean": "historical_monthly_avg",
}


def backtest(
    curated_df: DataFrame,
    features: Sequence[str] = PAST_FEATURES,
    config: Ridge = Ridge(),
) -> DataFrame:
    """Run a yearly expanding-window backtest of ridge and the naive baselines on a persisted curated table.

    Cross products are additive, so a single aggregation by year is enough to fit every model. The collected and
    broadcast data is bounded by the number of years.
    """
    df = add_columns(
        replace_non_finite(filter_trainable(curated_df), features),
        {"y": TARGET, "test_year": f"year({START_DATE})"},
    )
    products_df = linear.grouped_cross_products(
        df, "string(test_year)", [f"array({', '.join(features)})"]
    )
    ranges_df = df.groupBy("test_year").agg(
        Summarizer.metrics("min", "max").summary(feature_vector(features))
    )
    products, ranges = map(
        dict,
        run_concurrently(
            curated_df.sparkSession, [products_df.collect, ranges_df.collect]
        ),
    )

    models = []
    train_products = 0.0
    feature_min = np.inf
    feature_max = -np.inf
    for year, next_year in pairwise(sorted(ranges)):
        train_products = train_products + linear.to_square_matrix(products[str(year)])
        feature_min = np.minimum(feature_min, ranges[year]["min"])
        feature_max = np.maximum(feature_max, ranges[year]["max"])
        variances = (
            np.diag(linear.centre_cross_products(train_products)[1])[:-1]
            / train_products[0, 0]
        )
        # Rounding error can give a constant feature non-zero variance, so detect it by range and give it zero weight.
        scale_factors = (
            np.where((feature_min < feature_max) & (variances > 0), variances, np.inf)
            ** -0.5
        )
        coefficients = linear.ridge_coefficients(
            train_products, config.alpha, scale_factors
        )
        models.append((next_year, round(train_products[0, 0]), *coefficients.tolist()))

    schema = {
        "test_year": "int",
        "n_train": "bigint",
        **dict.fromkeys(coefficient_names(features), "double"),
    }
    df = left_join(
        df,
        curated_df.sparkSession.createDataFrame(models, to_ddl(schema)),
        ("test_year",),
        broadcast=True,
    )
    forecast_exprs = {
        "ridge": f"greatest({prediction_sql(features)}, 0D)",
        **NAIVE_FORECASTS,
    }
    predictions_df = add_columns(df.filter("n_train IS NOT NULL"), forecast_exprs)
    long_df = predictions_df.unpivot(
        ["test_year", "n_train", "y"], list(forecast_exprs), "model", "pred"
    )
    return (
        error_metrics(long_df, ("test_year", "model", "n_train"))
        .withColumnRenamed("n", "n_test")
        .drop("mape")
    )


def compare_areas(data: TrainingData, config: Ridge = Ridge()) -> DataFrame:
    """Compare the errors of per-area models with those of the overall model, by region or country and split."""
    areas_df = add_columns(
        data.rows, {"_area": f"array('region:' || {REGION}, 'country:' || {COUNTRY})"}
    )
    overall_model, area_models = run_concurrently(
        data.table.sparkSession,
        [
            lambda: config.fit(data),
            lambda: LookupTable.of(
                config.fit_groups(areas_df, "_area", data.features), ("_area",)
            ),
        ],
    )
    weights_expr = f"array({', '.join(coefficient_names(data.features))}) AS _weights"
    area_models = replace(
        area_models,
        table=area_models.table.selectExpr("_area", "n_train", weights_expr),
    )
    passthrough_cols = ("split", "y", "pred")
    features_expr = f"array({', '.join(data.features)}) AS _x"
    packed_df = break_codegen_stage(
        overall_model.predict(areas_df).selectExpr(
            "_area", *passthrough_cols, features_expr
        )
    )
    joined_df = area_models.attach_to(
        packed_df.selectExpr(
            "explode_outer(_area) AS _area", *passthrough_cols, "_x"
        ).dropna(subset="_area")
    )
    area_pred_expr = array_prediction_sql("_weights", "_x", len(data.features))
    errors_df = add_columns(
        joined_df,
        {"area_error": f"y - ({area_pred_expr})", "overall_error": "y - pred"},
    )
    metrics = {"n": "count(*)", "n_train": "coalesce(max(n_train), 0)"}
    for model in ("area", "overall"):
        metrics |= {
            f"{model}_mae": f"avg(abs({model}_error))",
            f"{model}_rmse": f"sqrt(avg(pow({model}_error, 2)))",
        }
    area_exprs = (
        "substring_index(_area, ':', 1) AS area_level",
        "substring(_area, instr(_area, ':') + 1) AS area",
    )
    return aggregate(
        break_codegen_stage(errors_df), ("_area", "split"), metrics
    ).selectExpr(*area_exprs, "split", *metrics)
