"""Tests for deep forests trained as top levels plus subtrees, using synthetic data."""

import tracemalloc

import numpy as np
import pytest
from pyspark.ml.regression import DecisionTreeRegressor

from panelcast.limits import TREE_MEMORY_SETTING
from panelcast.models import Forest, Regressor, deep_forest, mllib, nodes, trees
from panelcast.models.deep_forest import grow_forest
from panelcast.models.nodes import TreeParams
from panelcast.models.preprocessing import feature_vector
from panelcast.plans.inputs import load_training_data
from tests.support import column, make_df, settings, make_weekly_reports, write_tables

INPUTS = ["a", "b", "c", "constant"]


@pytest.mark.parametrize("leaf_minimum", [1, 9])
def test_deep_forest_matches_mllib_decision_tree(spark, monkeypatch, leaf_minimum):
    monkeypatch.setattr(deep_forest, "_MIN_BLOCK_ROWS", 1000)
    rng = np.random.default_rng(0)
    a, b, c = rng.integers(20, size=(3, 3000)).astype(float)
    y = a * b + 30 * np.sin(c) + rng.normal(size=3000)
    df = make_df(spark, row_id=range(3000), y=y, a=a, b=b, c=c, constant=np.ones(3000))
    model, gains = grow_forest(
        df,
        INPUTS,
        3000,
        2,
        TreeParams(8, leaf_minimum, len(INPUTS), bootstrap=False, seed=1),
    )

    vectors_df = df.select(
        "row_id", "y", feature_vector(INPUTS).alias(mllib.VECTOR_COL)
    )
    tree = DecisionTreeRegressor(
        maxDepth=8, minInstancesPerNode=leaf_minimum, **mllib.COLUMN_PARAMS
    ).fit(vectors_df)
    expected = column(tree.transform(vectors_df), mllib.PREDICTION_COL)
    np.testing.assert_allclose(column(model.predict(df), "pred"), expected, atol=1e-8)
    assert gains.sum() / 2 == pytest.approx(
        3000 * y.var() - ((y - expected) ** 2).sum()
    )
    assert gains[-1] == 0


def test_constant_labels_produce_no_splits(spark):
    df = make_df(spark, row_id=range(50), y=[0.1] * 50, a=np.arange(50.0))
    model, gains = grow_forest(
        df, ["a"], 50, 3, TreeParams(20, 1, 1, bootstrap=True, seed=1)
    )
    assert column(model.predict(df), "pred") == [0.1] * 50
    assert not gains.any()


def test_histogram_subtraction_scans_fewer_rows_and_builds_same_subtree(monkeypatch):
    rng = np.random.default_rng(0)
    bins = rng.integers(8, size=(4000, 5), dtype=np.uint8)
    sample = nodes.BootstrapSample(
        bins,
        np.rint(np.exp(bins[:, :3].sum(axis=1) / 4)),
        rng.integers(1, 4, 4000, np.uint8),
    )
    params = TreeParams(10, 1, 5, bootstrap=True, seed=1, widths=(8,) * 5)
    row_counts = []
    original_histograms = nodes.histograms
    monkeypatch.setattr(
        nodes,
        "histograms",
        lambda rows, *args: row_counts.append(len(rows.y))
        or original_histograms(rows, *args),
    )
    subtree = nodes.grow(sample, 0, params, rng)
    rows_below_root = sum(row_counts[1:])

    row_counts.clear()
    monkeypatch.setattr(nodes, "_KEPT_NODES", 0)
    assert nodes.grow(sample, 0, params, rng).tobytes() == subtree.tobytes()
    assert rows_below_root < sum(row_counts[1:]) / 2
    monkeypatch.setattr(nodes, "_KEPT_NODES", 20)
    assert nodes.grow(sample, 0, params, rng).tobytes() == subtree.tobytes()


def test_tree_traversal_has_low_memory_overhead():
    rng = np.random.default_rng(0)
    bins = rng.integers(2, size=(1_000_003, 3), dtype=np.uint8)
    y = bins @ [1.0, 10.0, 100.0]
    sample = nodes.BootstrapSample(bins[:5000], y[:5000], np.ones(5000, np.uint8))
    tree = nodes.grow(
        sample, 0, TreeParams(3, 1, 3, bootstrap=False, seed=1, widths=(2, 2, 2)), rng
    )
    tracemalloc.start()
    try:
        leaf_indices = nodes.walk(tree, bins)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    np.testing.assert_array_equal(tree["value"][leaf_indices], y)
    assert peak_bytes < 1.5 * 8 * len(bins)


def test_large_forest_trains_and_round_trips_under_low_memory_limit(
    spark, tmp_path, folder, monkeypatch
):
    monkeypatch.setattr(trees, "MAX_GROUP_NODES", 1000)
    data = load_training_data(
        spark,
        write_tables(
            tmp_path, case_reports=make_weekly_reports(i * 37 % 101 for i in range(400))
        ),
    )
    with settings(spark, {TREE_MEMORY_SETTING: 1000}):
        model = Forest(n_estimators=10, max_features="0.5").fit(data)
        model.save(folder)
        fitted_pdf, loaded_pdf = (
            forest.predict(data.rows)
            .select("row_id", "y", "pred")
            .toPandas()
            .set_index("row_id")
            .sort_index()
            for forest in (model, Regressor.load(folder))
        )
    assert len(fitted_pdf) == 400 and fitted_pdf.equals(loaded_pdf)
    assert ((fitted_pdf["y"] - fitted_pdf["pred"]) ** 2).mean() < 0.05 * fitted_pdf[
        "y"
    ].var()
    assert sum(model.importances().values()) == pytest.approx(1)
