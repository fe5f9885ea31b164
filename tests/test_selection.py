"""Tests for model selection and the resumable pipeline using small forests. See test_accuracy for full-size forests."""

from collections import Counter
from dataclasses import dataclass

import numpy as np
import pytest
from panelcast.models import BoostedTrees, Forest
from panelcast.models.regressor import Recipe
from panelcast.models.search import ForestSearch
from panelcast.models.workbench import MODEL_CONFIGS
from panelcast.operators import selection
from panelcast.plans.training_data_sql import TRAINING_DATA_SQL
from tests.support import make_df, run_sql, stop, get_test_data_dir

SMALL_RECIPES = {
    **MODEL_CONFIGS,
    "random_forest": Forest(n_estimators=6, max_depth=6),
    "boosted_trees": BoostedTrees(n_estimators=3, max_depth=3, learning_rate=0.5),
    "extra_trees": Forest(
        n_estimators=6, max_depth=4, max_features="sqrt", bootstrap=False
    ),
    "forest_tuned": ForestSearch(
        {"max_depth": (1, 5), "n_estimators": (3, 6)}, draws=3
    ),
    "forest_aggressive": ForestSearch(
        {"max_depth": (2, 3), "n_estimators": (3,)}, draws=2
    ),
}

fit_counts = Counter()


@dataclass(frozen=True)
class FitCountingRecipe:
    name: str
    recipe: Recipe

    def fit(self, data):
        fit_counts[self.name] += 1
        return self.recipe.fit(data)


@pytest.fixture(scope="module")
def train_labels():
    labels_table = run_sql(
        get_test_data_dir("sf0.001"),
        f"SELECT y FROM ({TRAINING_DATA_SQL}) WHERE split = 'train' ORDER BY ord",
    )
    return labels_table["y"].to_numpy()


@pytest.mark.parametrize(
    "val_r2, val_mae, winner",
    [
        ([0.99, 0.96, 0.90], [3.0, 2.0, 1.0], "forest_tuned"),
        ([0.99, 0.99, 0.99], [0.3, 0.1 + 0.2, 0.1 + 0.2], "random_forest"),
        ([0.94, 0.80, 0.90], [3.0, 2.0, 1.0], "extra_trees"),
    ],
    ids=[
        "lowest error that passes",
        "ties go to the first listed",
        "best score if none passes",
    ],
)
def test_selection_rule_picks_expected_model(spark, val_r2, val_mae, winner):
    metrics_df = make_df(
        spark,
        model=["extra_trees", "forest_tuned", "random_forest"],
        val_r2=val_r2,
        val_mae=val_mae,
    )
    metrics_df = metrics_df.selectExpr(
        "*", "1 AS run_id", "0.01D AS r2_gap", "1D AS mae_ratio"
    )
    assert (
        selection.apply_selection_rule(metrics_df, selection.REGULARIZED_RULE)
        .filter("selected")
        .first()["model"]
        == winner
    )
