"""Tests for level-wise random forest training on synthetic data."""

from dataclasses import replace
from pathlib import Path

import numpy as np
import pytest
from pyspark.ml.regression import DecisionTreeRegressor

from panelcast.models import Forest, Regressor, mllib, search, shallow_forest, trees
from panelcast.models.nodes import TreeParams
from panelcast.models.preprocessing import feature_vector
from panelcast.models.shallow_forest import BinnedRows
from panelcast.operators.splits import expanding_folds
from panelcast.plans.inputs import load_training_data
from tests.support import column, make_df, make_weekly_reports, write_tables

INPUTS = ["constant", "a", "b", "c"]
UNBOUNDED_LABEL_RANGE = (-np.inf, np.inf)


@pytest.fixture(scope="module")
def rows(spark):
    rng = np.random.default_rng(0)
    a, b, c = rng.integers(20, size=(3, 3000)).astype(float)
    y = a * b + 30 * np.sin(c) + rng.normal(size=3000)
    return make_df(
        spark, row_id=range(3000), y=y, a=a, b=b, c=c, constant=np.ones(3000)
    )


@pytest.fixture(scope="module")
def binned(rows):
    return BinnedRows.of(rows, INPUTS, 3000)


@pytest.fixture(scope="module")
def data(spark, tmp_path_factory):
    reports = make_weekly_reports(i * 37 % 101 for i in range(400))
    return load_training_data(
        spark, write_tables(tmp_path_factory.mktemp("reports"), case_reports=reports)
    )


@pytest.fixture
def without_mllib(monkeypatch):
    monkeypatch.setattr(trees, "MAX_MLLIB_ROWS", 0)
    monkeypatch.delattr(mllib, "ForestRegressor")


def test_tree_matches_mllib_across_row_blocks_and_node_batches(
    rows, binned, monkeypatch
):
    monkeypatch.setattr(shallow_forest, "_NODES_PER_RUN", 3)
    fitted_trees, gains = binned.grow(
        2, TreeParams(6, 40, len(INPUTS), bootstrap=False, seed=1)
    )

    vectors_df = rows.select(
        "row_id", "y", feature_vector(INPUTS).alias(mllib.VECTOR_COL)
    )
    mllib_tree = DecisionTreeRegressor(
        maxDepth=6, minInstancesPerNode=40, **mllib.COLUMN_PARAMS
    ).fit(vectors_df)
    expected = column(mllib_tree.transform(vectors_df), mllib.PREDICTION_COL)
    y = np.array(column(rows, "y"))
    assert binned.blocks.count() > 1
    np.testing.assert_allclose(
        column(binned.model(fitted_trees, UNBOUNDED_LABEL_RANGE).predict(rows), "pred"),
        expected,
        atol=1e-8,
    )
    assert gains.sum() / 2 == pytest.approx(
        3000 * y.var() - ((y - expected) ** 2).sum()
    )


def test_random_trees_are_distinct_independent_of_core_count_and_leave_no_shuffle_files(
    spark, binned, monkeypatch
):
    def list_shuffle_files():
        local_dirs = (
            spark.sparkContext._jsc.sc()
            .env()
            .blockManager()
            .diskBlockManager()
            .localDirsString()
        )
        return {
            file
            for local_dir in local_dirs
            for file in Path(local_dir).rglob("shuffle_*")
        }

    params = TreeParams(3, 5, 2, bootstrap=True, seed=1)
    files_before = list_shuffle_files()
    baseline_trees, gains = binned.grow(6, params)
    monkeypatch.setattr(shallow_forest, "_BINS_PER_TASK", 512)
    parallel_trees, _ = binned.grow(6, params, cores=4)
    assert list_shuffle_files() <= files_before
    assert [tree.tobytes() for tree in baseline_trees] == [
        tree.tobytes() for tree in parallel_trees
    ]
    assert len({tree["value"][0] for tree in baseline_trees}) == 6
    assert gains[0] == 0 and gains[1:].all()


def test_large_dataset_search_scores_match_individually_trained_forests(
    data, without_mllib
):
    large_forest = Forest(
        n_estimators=5, max_depth=3, min_samples_split=10, max_features="0.3"
    )
    small_forest = replace(large_forest, n_estimators=2, max_depth=2)
    errors = search.cross_validate([large_forest, small_forest], data, 2)

    fold = expanding_folds(data.sizes.train, 2)[1]
    numbered_df = data.ordered_rows.where("split = 'train'")
    binned_train = BinnedRows.of(
        numbered_df.where(fold.is_train),
        mllib.float_feature_exprs(data.features),
        fold.test_start,
    )
    for forest in (large_forest, small_forest):
        model = binned_train.model(
            binned_train.grow(forest.n_estimators, forest.growth(52))[0],
            UNBOUNDED_LABEL_RANGE,
        )
        (expected,) = (
            model.predict(numbered_df.where(fold.is_test))
            .selectExpr("avg(abs(y - pred))")
            .first()
        )
        assert errors[forest][1] == pytest.approx(expected)


def test_jointly_trained_forests_match_individually_trained_forests(
    binned, monkeypatch
):
    monkeypatch.setattr(shallow_forest, "_NODES_PER_RUN", 16)
    shapes = {1: (2, 6), 25: (3, 5), 60: (2, 7), 400: (3, 4), 5000: (1, 2)}
    params = TreeParams(0, 0, 2, bootstrap=True, seed=1)
    joint_results = binned.grow_together(
        {min_leaf_size: [shape] for min_leaf_size, shape in shapes.items()}, params
    )
    for min_leaf_size, (n_trees, depth) in shapes.items():
        expected_trees, gains = binned.grow(
            n_trees, params._replace(max_depth=depth, leaf_minimum=min_leaf_size)
        )
        assert [tree.tobytes() for tree in joint_results[min_leaf_size][0]] == [
            tree.tobytes() for tree in expected_trees
        ]
        np.testing.assert_array_equal(joint_results[min_leaf_size][1], gains)
    assert len(
        {fitted_trees[0].tobytes() for fitted_trees, _ in joint_results.values()}
    ) == len(shapes)


def test_batching_histograms_for_wide_levels_gives_same_tree(binned, monkeypatch):
    params = TreeParams(5, 1, 2, bootstrap=True, seed=1)
    (unbatched_tree,), _ = binned.grow(1, params)
    monkeypatch.setattr(shallow_forest, "_NODES_PER_RUN", 3)
    monkeypatch.setattr(shallow_forest, "_BINS_AT_ONCE", 400)
    (batched_tree,), _ = binned.grow(1, params)
    assert batched_tree.tobytes() == unbatched_tree.tobytes()


def test_searching_more_min_leaf_sizes_adds_no_data_passes(
    data, without_mllib, monkeypatch
):
    passes = []
    original_split_level = BinnedRows._split_level
    monkeypatch.setattr(
        BinnedRows,
        "_split_level",
        lambda *args: passes.append(1) or original_split_level(*args),
    )
    candidates = [
        Forest(
            n_estimators=1,
            max_depth=2,
            min_samples_leaf=min_leaf_size,
            max_features="0.5",
        )
        for min_leaf_size in (2, 25, 40)
    ]
    errors = search.cross_validate(candidates, data, 2)
    assert len(passes) == 2 * 2
    assert (
        errors[candidates[-1]]
        == search.cross_validate(candidates[-1:], data, 2)[candidates[-1]]
        != errors[candidates[0]]
    )


def test_large_dataset_forest_fits_and_round_trips_through_save_and_load(
    data, folder, without_mllib
):
    model = Forest(
        n_estimators=6, max_depth=4, max_features="0.5", bootstrap=False
    ).fit(data)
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
