"""Model comparison and selection for each training run. The test split is never used for selection."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from panelcast.columns import TARGET
from panelcast.functions.literals import INFINITY, text, texts
from panelcast.functions.numeric import round_for_ranking
from panelcast.operators import metrics
from panelcast.operators.frames import add_columns, alias_exprs
from panelcast.operators.lookup import join_lookup
from panelcast.operators.metrics import BY_MODEL, RUN_ID
from panelcast.workspace import checkpoint

BASE_MODEL = "random_forest"

# Acceptance thresholds: minimum validation R-squared and maximum degradation from train to validation.
MIN_VAL_R2 = 0.95
MAX_R2_GAP = 0.02
MAX_MAE_RATIO = 2.0

TEST_METRICS = ("mae", "rmse", "mape", "r2", "directional_accuracy", "bias", "mase")

# Metrics used to compare models: 1 if higher is better, -1 if lower is better.
COMPARED_METRICS = {
    "train_r2": 1,
    "val_r2": 1,
    "test_r2": 1,
    "r2_gap": -1,
    "val_mae": -1,
    "test_mae": -1,
    "test_rmse": -1,
}

_MEETS_TARGET = f"r2_gap < {MAX_R2_GAP} AND val_r2 > {MIN_VAL_R2}"


@dataclass(frozen=True)
class SelectionRule:
    """A rule that selects the candidate with the lowest validation MAE among those that satisfy ``passes``.

    If none passes, the candidate with the highest ``score`` is selected. Ties are broken by ``candidates`` order.
    """

    candidates: tuple[str, ...]
    passes: str
    score: str


LOWEST_ERROR_RULE = SelectionRule(
    ("linear", "ridge", BASE_MODEL, "boosted_trees", "sequence"),
    passes="true",
    score="-val_mae",
)
REGULARIZED_RULE = SelectionRule(
    (BASE_MODEL, "forest_tuned", "extra_trees", "boosted_trees"),
    passes=f"{_MEETS_TARGET} AND mae_ratio < {MAX_MAE_RATIO}",
    score="val_r2 - 10 * r2_gap - 0.1D * mae_ratio",
)
FINAL_RULE = SelectionRule(
    (
        BASE_MODEL,
        "forest_tuned",
        "forest_aggressive",
        "weighted_ensemble",
        "voting_ensemble",
    ),
    passes=_MEETS_TARGET,
    score="100 * val_r2 - 1000 * r2_gap - 0.1D * val_mae",
)


def model_sort_key(model_names: Sequence[str]) -> str:
    """Build a sort key for ``model`` that puts the listed models first, in order, followed by the rest by name."""
    return f"coalesce(nullif(array_position(array({texts(model_names)}), model), 0), {len(model_names) + 1}), model"


def build_scorecard(predictions: DataFrame) -> DataFrame:
    """Return one row per run and model with the error metrics for each split and the train-validation gaps."""
    metrics_by_split = dict.fromkeys(
        ("train", "val", "test"), tuple(metrics.ERROR_METRIC_EXPRS)
    )
    scorecard = metrics.pivot_splits(
        metrics.error_metrics(predictions), metrics_by_split
    )
    gap_exprs = {
        "r2_gap": "train_r2 - val_r2",
        "mae_ratio": f"if(train_mae = 0, {INFINITY}, val_mae / train_mae)",
    }
    return add_columns(add_columns(scorecard, gap_exprs), {"target_met": _MEETS_TARGET})


def overfitting_metrics(predictions: DataFrame) -> DataFrame:
    """Return the scorecard's train and validation metrics for models with predictions in both splits."""
    scorecard = build_scorecard(predictions.filter("split IN ('train', 'val')")).filter(
        "train_n > 0 AND val_n > 0"
    )
    return scorecard.selectExpr(
        *BY_MODEL,
        "train_mae",
        "val_mae",
        "train_r2",
        "val_r2",
        "r2_gap",
        "mae_ratio",
        "target_met",
    )


def apply_selection_rule(scorecard: DataFrame, rule: SelectionRule) -> DataFrame:
    """Filter to the rule's candidates and add ``passed``, ``score`` and ``selected`` (true for one model per run)."""
    candidates = scorecard.filter(f"model IN ({texts(rule.candidates)})")
    candidates = add_columns(
        candidates, {"passed": f"({rule.passes}) IS TRUE", "score": rule.score}
    )
    order_by = f"passed DESC, {round_for_ranking('if(passed, val_mae, -score)')} NULLS LAST, {model_sort_key(rule.candidates)}"
    return add_columns(
        candidates,
        {
            "selected": f"row_number() OVER (PARTITION BY {RUN_ID} ORDER BY {order_by}) = 1"
        },
    )


def select_best_models(predictions: DataFrame, rule: SelectionRule) -> DataFrame:
    """Return the overfitting metrics of the model that ``rule`` selects for each run."""
    return (
        apply_selection_rule(overfitting_metrics(predictions), rule)
        .filter("selected")
        .drop("selected")
    )


def get_test_predictions(predictions: DataFrame, best_models: DataFrame) -> DataFrame:
    """Return the test predictions of the selected models only."""
    joined = join_lookup(
        predictions.filter("split = 'test'"),
        best_models.selectExpr(*BY_MODEL, "true AS _won"),
        BY_MODEL,
    )
    return joined.filter("_won").drop("_won")


def leaderboard(predictions: DataFrame) -> DataFrame:
    """Rank each run's models by validation MAE. Only the best model is evaluated on the test split."""
    val_metrics = metrics.all_metrics(predictions.filter("split = 'val'"), BY_MODEL)
    order_by = (
        f"{round_for_ranking('mae')}, {model_sort_key(LOWEST_ERROR_RULE.candidates)}"
    )
    ranked = checkpoint(
        val_metrics.selectExpr(
            *BY_MODEL,
            f"row_number() OVER (PARTITION BY {RUN_ID} ORDER BY {order_by}) AS position",
            *_prefix_columns(
                "val", ("mae", "rmse", "mape", "r2", "directional_accuracy", "bias")
            ),
        )
    )
    test_predictions = checkpoint(
        get_test_predictions(predictions, ranked.filter("position = 1"))
    )
    error_metrics = metrics.regression_metrics(test_predictions, BY_MODEL).drop("n")
    test_metrics = error_metrics.join(
        metrics.series_metrics(test_predictions, BY_MODEL).drop("n"), list(BY_MODEL)
    )
    test_metrics = test_metrics.selectExpr(
        *BY_MODEL, *_prefix_columns("test", test_metrics.columns[len(BY_MODEL) :])
    )
    return ranked.join(test_metrics, list(BY_MODEL), "left")


def compare_with_base(scorecard: DataFrame, base_model: str = BASE_MODEL) -> DataFrame:
    """Return the percentage improvement over ``base_model`` per run, other model and metric available for both."""
    stack_args = ", ".join(
        f"'{name}', {sign}, {name}" for name, sign in COMPARED_METRICS.items()
    )
    melted = scorecard.selectExpr(
        *BY_MODEL,
        f"stack({len(COMPARED_METRICS)}, {stack_args}) AS (metric, sign, model_value)",
    )
    base_value = f"max(if(model = {text(base_model)}, model_value, NULL)) OVER (PARTITION BY {RUN_ID}, metric)"
    comparisons = add_columns(
        add_columns(melted, {"base_value": base_value}),
        {"gain": "sign * (model_value - base_value)"},
    )
    return comparisons.filter(
        f"model <> {text(base_model)} AND gain IS NOT NULL"
    ).selectExpr(
        *BY_MODEL,
        "metric",
        "base_value",
        "model_value",
        f"if({round_for_ranking('base_value')} > 0, 100 * gain / base_value, 0) AS improvement_pct",
        f"{round_for_ranking('gain')} > 0 AS improved",
    )


def describe_final_models(predictions: DataFrame) -> DataFrame:
    """Return one row per run with the final model, its metrics, and the R-squared gaps of the final and base models."""
    base_gap = (
        f"max(if(model = '{BASE_MODEL}', r2_gap, NULL)) OVER (PARTITION BY {RUN_ID})"
    )
    scorecard = build_scorecard(
        predictions.filter(f"model IN ({texts(FINAL_RULE.candidates)})")
    ).filter("train_n > 0 AND val_n > 0")
    best_models = checkpoint(
        apply_selection_rule(
            add_columns(scorecard, {"original_r2_gap": base_gap}), FINAL_RULE
        ).filter("selected")
    )
    test_metrics = metrics.series_metrics(
        get_test_predictions(predictions, best_models), BY_MODEL
    )
    test_metrics = test_metrics.selectExpr(
        *BY_MODEL, *_prefix_columns("test", ("directional_accuracy", "bias", "mase"))
    )
    summary = best_models.drop("target_met").join(test_metrics, list(BY_MODEL), "left")
    return add_columns(
        summary,
        {"target_col": text(TARGET), "target_met": f"abs(r2_gap) < {MAX_R2_GAP}"},
    )


def _prefix_columns(split: str, columns: Sequence[str]) -> list[str]:
    return alias_exprs({f"{split}_{name}": name for name in columns})
