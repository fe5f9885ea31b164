"""Blend two models' predictions and search for the weights that balance error against overfitting."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from panelcast.columns import ROW_ID
from panelcast.functions.literals import double, text, texts
from panelcast.functions.numeric import round_for_ranking
from panelcast.operators.frames import add_columns, aggregate
from panelcast.operators.lookup import join_lookup
from panelcast.operators.metrics import (
    IS_SCORABLE,
    RUN_ID,
    TIME_ORDER,
    error_metrics,
    pivot_models,
    pivot_splits,
)

BASE_PERCENTAGES = (30, 50, 70)

# Penalty added to the MAE, in cases, per unit of train/validation R-squared gap.
GAP_PENALTY = 1000

# This form avoids floating-point error when the two predictions are equal.
_BLEND_EXPR = "other_pred + base_pct / 100D * (base_pred - other_pred)"


def pair_predictions(predictions_df: DataFrame, base: str, other: str) -> DataFrame:
    """Pair two models' finite predictions by run and report. The label and split come from ``base``."""
    pivot_cols = {
        "split": (base, "split"),
        "y": (base, "y"),
        "base_pred": (base, "pred"),
        "other_pred": (other, "pred"),
    }
    return pivot_models(predictions_df.filter(IS_SCORABLE), pivot_cols).dropna(
        subset=["base_pred", "other_pred"]
    )


def search_weights(
    pairs_df: DataFrame, percentages: Sequence[int] = BASE_PERCENTAGES
) -> DataFrame:
    """Score each candidate weight for every run with train and validation pairs, and flag the best per run."""
    candidates_expr = f"explode(array({', '.join(map(str, percentages))}))"
    candidates_df = add_columns(
        pairs_df.filter("split IN ('train', 'val')"), {"base_pct": candidates_expr}
    )
    group_cols = (RUN_ID, "base_pct")
    metrics_df = error_metrics(
        add_columns(candidates_df, {"pred": _BLEND_EXPR}), (*group_cols, "split")
    )
    pivoted_df = pivot_splits(
        metrics_df, {"train": ("n", "r2"), "val": ("n", "mae", "r2")}, group_cols
    )
    scored_df = pivoted_df.filter("train_n > 0 AND val_n > 0").selectExpr(
        *group_cols,
        "val_mae",
        "train_r2",
        "val_r2",
        "train_r2 - val_r2 AS r2_gap",
        f"val_mae + {GAP_PENALTY} * (train_r2 - val_r2) AS score",
    )
    order_by = f"{round_for_ranking('score')} NULLS LAST, base_pct"
    return add_columns(
        scored_df,
        {
            "is_best": f"row_number() OVER (PARTITION BY {RUN_ID} ORDER BY {order_by}) = 1"
        },
    )


def blend(pairs_df: DataFrame, weights_df: DataFrame) -> DataFrame:
    """Blend the paired predictions of each run that has a ``base_pct`` in ``weights_df``."""
    weighted_df = join_lookup(
        pairs_df, weights_df.select(RUN_ID, "base_pct"), (RUN_ID,)
    ).filter("base_pct IS NOT NULL")
    return weighted_df.selectExpr(
        RUN_ID, ROW_ID, "split", "base_pct", "y", f"{_BLEND_EXPR} AS pred"
    )


def weighted_sum(
    predictions_df: DataFrame, weights: Mapping[str, float], name: str
) -> DataFrame:
    """Return the weighted sum of the models' predictions as a model called ``name``. Weights are not normalised.

    Reports missing from any of the models are dropped.
    """
    weight_expr = f"map({', '.join(f'{text(model)}, {double(weight)}' for model, weight in weights.items())})[model]"
    members_df = predictions_df.filter(f"model IN ({texts(weights)})")
    summed_df = aggregate(
        members_df,
        (RUN_ID, "split", *TIME_ORDER, "y"),
        {"pred": f"sum({weight_expr} * pred)", "_n": "count(*)"},
    )
    return add_columns(
        summed_df.filter(f"_n = {len(weights)}"), {"model": text(name)}
    ).select(predictions_df.columns)
