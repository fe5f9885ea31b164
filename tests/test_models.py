"""Tests for preprocessing and regressors, checked against reference computations and saved models."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark import SparkContext
from pyspark.ml.regression import DecisionTreeRegressor

from panelcast.columns import MODEL_FEATURES
from panelcast.limits import TREE_MEMORY_SETTING
from panelcast.models import BoostedTrees, Forest, mllib, search, trees
from panelcast.models.preprocessing import prepare_training_data
from panelcast.models.workbench import MODEL_CONFIGS
from panelcast.plans.inputs import curated_table_of
from panelcast.plans.training_data_sql import TRAINING_DATA_SQL
from panelcast.workspace import store
from tests.support import ridge_predictions, run_sql, settings, get_test_data_dir

FEATURES = list(MODEL_FEATURES)
SMALL_FOREST = Forest(n_estimators=12, max_depth=6)


@pytest.fixture(scope="module")
def curated(spark):
    return store(curated_table_of(spark, get_test_data_dir("sf0.001")))


@pytest.fixture(scope="module")
def data(curated):
    return prepare_training_data(curated)


@pytest.fixture(scope="module")
def matrix():
    return (
        run_sql(get_test_data_dir("sf0.001"), TRAINING_DATA_SQL)
        .to_pandas()
        .sort_values("ord")
        .set_index("row_id")
    )


def align_to_matrix(matrix, df):
    return df.toPandas().set_index("row_id").loc[matrix.index]


def reference_ridge_predictions(matrix, features, alpha):
    return ridge_predictions(
        matrix[matrix["split"] == "train"], matrix, features, alpha
    )


def test_fingerprint_depends_on_content_not_partitioning(curated, data):
    assert prepare_training_data(curated.repartition(3)).fingerprint == data.fingerprint
    assert (
        prepare_training_data(curated.replace(70.0, 71.0, "humidity")).fingerprint
        != data.fingerprint
    )


def test_features_per_split_and_search_candidate_counts():
    strategies = ("all", "sqrt", "log2", "0.5", "0.3", "0.2")
    assert [
        Forest(max_features=strategy).features_per_split(52) for strategy in strategies
    ] == [52, 7, 5, 26, 15, 10]
    assert [
        len(set(MODEL_CONFIGS[name].candidates()))
        for name in ("forest_tuned", "forest_aggressive")
    ] == [50, 30]


def test_forest_is_deterministic_across_cores_partitions_and_memory(
    spark, curated, matrix, monkeypatch
):
    config = Forest(n_estimators=50, max_depth=4, max_features="sqrt")
    monkeypatch.setattr(mllib, "FOREST_BALANCE", 500)

    def fit_and_predict(df):
        data = prepare_training_data(df)
        model = config.fit(data)
        return (
            model,
            align_to_matrix(matrix, model.predict(data.rows).select("row_id", "pred"))[
                "pred"
            ],
        )

    baseline_model, expected = fit_and_predict(curated)
    monkeypatch.setattr(SparkContext, "defaultParallelism", 1)
    with settings(
        spark,
        {TREE_MEMORY_SETTING: config.groups()[0].max_nodes(10**9) * mllib.NODE_BYTES},
    ):
        low_memory_model, predicted = fit_and_predict(curated.repartition(3))
    assert all(group.resident for group in baseline_model.groups) and not any(
        group.resident for group in low_memory_model.groups
    )
    assert predicted.equals(expected)
    assert predicted.between(
        *matrix.loc[matrix["split"] == "train", "y"].agg(["min", "max"])
    ).all()


def test_fit_raises_when_tree_group_may_exceed_memory_limit(spark, data):
    with settings(spark, {TREE_MEMORY_SETTING: 1000}), pytest.raises(MemoryError):
        SMALL_FOREST.fit(data)


@pytest.mark.parametrize("rounds", [1, 3])
def test_boosting_residuals_and_feature_importances_match_reference(
    data, matrix, rounds
):
    train_pdf = matrix[matrix["split"] == "train"]
    residuals_df = trees.train_vectors(data).selectExpr(
        f"y - {train_pdf['y'].mean()!s}D AS y", mllib.VECTOR_COL
    )
    sse_history = [len(train_pdf) * train_pdf["y"].var(ddof=0)]
    gains = np.zeros(len(FEATURES))
    for _ in range(rounds):
        tree = DecisionTreeRegressor(
            maxDepth=3, maxBins=128, **mllib.COLUMN_PARAMS
        ).fit(residuals_df)
        residuals_df = tree.transform(residuals_df).selectExpr(
            f"y - 0.1D * {mllib.PREDICTION_COL} AS y", mllib.VECTOR_COL
        )
        sse_history.append(residuals_df.selectExpr("sum(y * y)").first()[0])
        gains += (sse_history[-2] - sse_history[-1]) * tree.featureImportances.toArray()

    model = BoostedTrees(n_estimators=rounds, max_depth=3).fit(data)
    predictions_pdf = align_to_matrix(
        train_pdf, model.predict(data.rows).select("row_id", "pred")
    )
    expected = np.sort(residuals_df.select("y").toPandas()["y"])
    np.testing.assert_allclose(
        np.sort(train_pdf["y"] - predictions_pdf["pred"]), expected, atol=1e-8
    )
    np.testing.assert_allclose(
        list(model.importances().values()),
        gains / (sse_history[0] - sse_history[-1]),
        atol=1e-9,
    )


def test_covering_forests_use_minimum_required_depth():
    candidates = [
        Forest(n_estimators=size, max_depth=depth)
        for size, depth in [(50, 15), (100, 8), (150, 10), (50, 8)]
    ]
    batches = search.covering_forests(candidates)
    assert [(batch.n_estimators, batch.max_depth) for batch in batches] == [
        (50, 15),
        (100, 10),
    ]
    assert batches[0].seed != batches[1].seed


def test_subforest_mae_matches_independently_trained_forest(spark, data):
    vectors_df = trees.train_vectors(data)

    def compute_mae(model):
        return (
            model.transform(vectors_df)
            .selectExpr(f"avg(abs(y - {model.getPredictionCol()}))")
            .first()[0]
        )

    deep_config = Forest(n_estimators=2, max_depth=7, bootstrap=False)
    shallow_config = replace(deep_config, max_depth=3)
    stump_config = replace(deep_config, max_depth=1)
    deep, shallow, stump, bagged = (
        f.grow(vectors_df, 52)
        for f in (deep_config, shallow_config, stump_config, SMALL_FOREST)
    )
    root_split_config = replace(deep_config, min_samples_split=data.sizes.train)
    mae_by_depth = search.evaluate_subforests(
        search.read_tree_nodes(spark, [deep]),
        [deep_config, shallow_config, root_split_config],
        vectors_df,
    )
    assert mae_by_depth == pytest.approx(
        [compute_mae(deep), compute_mae(shallow), compute_mae(stump)]
    )
    mae_by_size = search.evaluate_subforests(
        search.read_tree_nodes(spark, [bagged, deep]), [SMALL_FOREST], vectors_df
    )
    assert mae_by_size == pytest.approx([compute_mae(bagged)])


def test_cross_validation_uses_same_min_leaf_size_as_refit(data):
    loose_config = Forest(
        n_estimators=3, max_depth=5, min_samples_split=30, min_samples_leaf=15
    )
    strict_config = replace(loose_config, min_samples_split=100)
    refit_config = replace(loose_config, min_samples_leaf=50)
    cv_errors = search.cross_validate(
        [loose_config, strict_config, refit_config], data, 2
    )
    standalone_error = search.cross_validate([refit_config], data, 2)[refit_config]
    assert cv_errors[strict_config] == pytest.approx(standalone_error) and cv_errors[
        refit_config
    ] == pytest.approx(standalone_error)
    assert cv_errors[loose_config] != pytest.approx(standalone_error)
