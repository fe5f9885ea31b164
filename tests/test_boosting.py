"""Tests for gradient boosting on blocks of binned features, using synthetic data."""

import numpy as np
import pytest
from pyspark.ml.regression import DecisionTreeRegressor

from panelcast.models import BoostedTrees, Regressor, boosting, mllib, trees
from panelcast.models.preprocessing import feature_vector
from panelcast.plans.inputs import load_training_data
from tests.support import column, make_df, make_weekly_reports, write_tables

INPUTS = ["constant", "a", "b", "c"]


@pytest.fixture(scope="module")
def table():
    rng = np.random.default_rng(0)
    a, b, c = rng.integers(40, size=(3, 3000)).astype(float)
    y = a * b + 300 * np.sin(c) + rng.normal(size=3000)
    return {
        "row_id": range(3000),
        "y": y,
        "a": a,
        "b": b,
        "c": c,
        "constant": np.ones(3000),
    }


def test_each_round_matches_mllib_tree_fit_on_residuals(spark, table, monkeypatch):
    monkeypatch.setattr(boosting, "_USUAL_BLOCK_ROWS", 1000)
    monkeypatch.setattr(boosting, "_TREES_PER_UPDATE", 2)
    monkeypatch.setattr(boosting, "_TREES_PER_CHECKPOINT", 2)
    df = make_df(spark, **table)
    model, gains = boosting.fit_boosted_trees(
        df, INPUTS, 3000, rounds=4, depth=3, rate=0.5, max_bins=64
    )

    expected_preds = np.full(3000, table["y"].mean())
    expected_gain = 0.0
    for _ in range(4):
        residuals_df = make_df(spark, **{**table, "y": table["y"] - expected_preds})
        features_df = residuals_df.select(
            "row_id", "y", feature_vector(INPUTS).alias(mllib.VECTOR_COL)
        )
        tree = DecisionTreeRegressor(maxDepth=3, maxBins=64, **mllib.COLUMN_PARAMS).fit(
            features_df
        )
        tree_preds = np.array(column(tree.transform(features_df), mllib.PREDICTION_COL))
        expected_preds = expected_preds + 0.5 * tree_preds
        expected_gain = expected_gain + 3000 * tree_preds.var()
    np.testing.assert_allclose(
        column(model.predict(df), "pred"), expected_preds, atol=1e-8
    )
    assert gains.sum() == pytest.approx(expected_gain) and gains[0] == 0


def test_fit_is_independent_of_block_size_and_unpersists_blocks(
    spark, table, monkeypatch
):
    df = make_df(spark, **table)
    initial_rdd_ids = set(spark.sparkContext._jsc.getPersistentRDDs())
    default_model, _ = boosting.fit_boosted_trees(
        df, INPUTS, 3000, rounds=2, depth=2, rate=0.1, max_bins=16
    )
    monkeypatch.setattr(boosting, "_MAX_BLOCK_ROWS", 300)
    small_block_model, _ = boosting.fit_boosted_trees(
        df, INPUTS, 3000, rounds=2, depth=2, rate=0.1, max_bins=16
    )
    assert column(default_model.predict(df), "pred") == column(
        small_block_model.predict(df), "pred"
    )
    assert set(spark.sparkContext._jsc.getPersistentRDDs()) <= initial_rdd_ids


@pytest.mark.parametrize("label", [0.0, 0.1])
def test_constant_labels_produce_no_splits(spark, label):
    df = make_df(spark, row_id=range(50), y=[label] * 50, a=np.arange(50.0))
    model, gains = boosting.fit_boosted_trees(
        df, ["a"], 50, rounds=6, depth=6, rate=0.1, max_bins=128
    )
    assert column(model.predict(df), "pred") == pytest.approx([label] * 50)
    assert not gains.any()


def test_boosting_above_mllib_row_limit_fits_saves_and_loads(
    spark, tmp_path, folder, monkeypatch
):
    monkeypatch.setattr(trees, "MAX_MLLIB_ROWS", 0)
    monkeypatch.delattr(mllib, "BoostingRegressor")
    data = load_training_data(
        spark,
        write_tables(
            tmp_path, case_reports=make_weekly_reports(i * 37 % 101 for i in range(400))
        ),
    )
    model = BoostedTrees(n_estimators=4, max_depth=3, learning_rate=0.5).fit(data)
    model.save(folder)
    fitted_pdf, loaded_pdf = (
        regressor.predict(data.rows)
        .select("row_id", "y", "pred")
        .toPandas()
        .set_index("row_id")
        .sort_index()
        for regressor in (model, Regressor.load(folder))
    )
    assert len(fitted_pdf) == 400 and fitted_pdf.equals(loaded_pdf)
    assert ((fitted_pdf["y"] - fitted_pdf["pred"]) ** 2).mean() < 0.05 * fitted_pdf[
        "y"
    ].var()
    assert sum(model.importances().values()) == pytest.approx(1)
