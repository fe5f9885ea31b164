"""Check percentiles, outliers, splits, label encoding and metrics against hand-computed or NumPy values."""

from datetime import date
from math import ceil, floor
from statistics import NormalDist

import numpy as np
import pytest

from panelcast.columns import CURATED_FEATURES
from panelcast.limits import MAX_INLINE_LABELS
from panelcast.operators import metrics, outliers, profile, splits
from panelcast.operators.encoding import LabelCodes
from panelcast.operators.quantiles import Distributions
from panelcast.plans import evaluation
from tests.support import (
    assert_same_rows,
    collect_by_key,
    column,
    make_df,
    run_sql,
    settings,
)


@pytest.fixture(scope="module")
def long_tail(spark):
    df = make_df(spark, x=[1.0, 2.0, 3.0, 4.0, 100.0, None], flat=[0.1] * 6)
    return Distributions.of(
        df.selectExpr("*", "double(NULL) AS void"), ["x", "flat", "void"]
    )


def test_summary_statistics(long_tail):
    stats_by_feature = collect_by_key(profile.describe(long_tail), "feature")
    x_stats = [
        stats_by_feature["x"][name]
        for name in ("n", "q1", "median", "q3", "std", "skewness")
    ]
    assert x_stats == pytest.approx([5, 2, 3, 4, 43.617657, 2.232396])
    assert (
        stats_by_feature["flat"]["mean"],
        stats_by_feature["flat"]["std"],
        stats_by_feature["flat"]["skewness"],
    ) == (0.1, 0, 0)
    assert (stats_by_feature["void"]["n"], stats_by_feature["void"]["mean"]) == (
        0,
        None,
    )


def test_outlier_counts(long_tail):
    by_iqr = collect_by_key(outliers.iqr_outliers(long_tail), "feature")
    assert [
        by_iqr["x"][name] for name in ("lower_bound", "upper_bound", "n_outliers")
    ] == [-1, 7, 1]
    assert by_iqr["x"]["outlier_pct"] == pytest.approx(100 / 6)
    by_zscore = collect_by_key(outliers.zscore_outliers(long_tail), "feature")
    assert by_zscore["x"]["std"] == pytest.approx(39.012818)
    assert [row["n_outliers"] for row in by_zscore.values()] == [0, 0, 0]


def test_clipping_twice_narrows_the_bounds(long_tail):
    assert outliers.percentile_bounds(long_tail) == {
        "x": pytest.approx((1.04, 96.16)),
        "flat": (0.1, 0.1),
    }
    assert outliers.percentile_bounds(long_tail, twice=["x"])["x"] == pytest.approx(
        (1.0784, 92.4736)
    )


@pytest.mark.parametrize(
    "margin", [0.005, -0.0099], ids=["good pivots", "pivots too far out"]
)
def test_tail_percentiles_are_exact_regardless_of_sampled_pivots(
    spark, monkeypatch, margin
):
    monkeypatch.setattr(outliers, "_PIVOT_MARGIN", margin)
    rng = np.random.default_rng(1)
    columns = {
        "smooth": rng.lognormal(size=30_000),
        "steps": rng.poisson(2, 30_000).astype(float),
    }
    bounds = outliers.tail_bounds(
        make_df(spark, **columns), 30_000, list(columns), (0.01, 0.99)
    )
    for name, values in columns.items():
        assert bounds[name] == pytest.approx(
            np.quantile(values, [0.01, 0.99]), rel=1e-12
        )


def test_percentiles_of_sliced_column_match_numpy(spark, as_if_huge):
    values = np.random.default_rng(2).normal(size=5000).round(3)
    probabilities = {"lowest": 0.0, "low": 0.013, "median": 0.5, "highest": 1.0}
    row = (
        Distributions.of(make_df(spark, x=values), ["x"])
        .percentiles(probabilities)
        .first()
    )
    assert [row[name] for name in probabilities] == pytest.approx(
        np.quantile(values, list(probabilities.values()))
    )


def test_value_counts_skip_nulls_and_break_ties_by_value(spark):
    df = make_df(spark, source=["b", "a", None, "c", "c", None, None])
    assert column(profile.value_counts(df, "source"), "source", order="position") == [
        "c",
        "a",
        "b",
    ]
    assert column(
        profile.value_counts(df, "source", top=2), "n_reports", order="position"
    ) == [2, 1]


def test_split_sizes_and_folds():
    assert splits.SplitSizes.of(90) == splits.SplitSizes(62, 13, 15)
    assert [
        (fold.test_start, fold.test_end) for fold in splits.expanding_folds(10)
    ] == [(4, 6), (6, 8), (8, 10)]
    assert splits.expanding_folds(3) == []


@pytest.mark.parametrize("size", [0, 1, 5, 90, 3000])
def test_split_by_boundaries_matches_split_by_row_number(spark, as_if_huge, size):
    df = spark.range(size).selectExpr(
        "40 - id AS row_id",
        "date_add(DATE'1969-12-20', if(id % 2 = 0, 15, int(id % 20))) AS calendar_start_date",
    )
    index = splits.ChronologicalIndex.of(df)
    numbered_df = index.number(df)
    sorted_rows = sorted(
        numbered_df.collect(),
        key=lambda row: (row["calendar_start_date"], row["row_id"]),
    )
    assert [row["ord"] for row in sorted_rows] == list(range(size))
    sizes = index.sizes
    assert [row["split"] for row in sorted_rows] == ["train"] * sizes.train + [
        "val"
    ] * sizes.val + ["test"] * sizes.test
    assert_same_rows(index.add_split(df), numbered_df.drop("ord"))


@pytest.mark.parametrize("listed", [512, 0], ids=["listed", "as a table"])
def test_saved_label_codes_encode_unknown_labels_as_zero(spark, folder, listed):
    with settings(spark, {MAX_INLINE_LABELS.setting: listed}):
        LabelCodes.fit(make_df(spark, land=["THA", "BGD", "THA", None]), "land").save(
            folder
        )
    df = make_df(spark, row_id=[1, 2, 3, 4], land=["BGD", "THA", "ZZZ", None])
    assert column(LabelCodes.load(folder, "land").encode(df), "land_encoded") == [
        0,
        1,
        0,
        2,
    ]


@pytest.mark.parametrize("count", [0, 500])
def test_inline_label_lookup_avoids_full_linear_scan(spark, capsys, count):
    known_labels = sorted(
        ["", "Côte d'Or", "लेजि", *(f"L{i}" for i in range(497))][:count]
    )
    df = make_df(
        spark, row_id=range(count + 1), land=[*known_labels, "unknown"]
    ).repartition(1)
    encoded_df = LabelCodes("land", tuple(known_labels)).encode(df)
    assert column(encoded_df, "land_encoded") == [*range(count), 0]
    assert dict(encoded_df.dtypes)["land_encoded"] == "int"
    encoded_df.explain()
    assert "array_position([," not in capsys.readouterr().out


def test_metrics_match_hand_computed_values(spark):
    values = {"y": [0.0, 9.0, 9.0, 4.0], "pred": [1.0, 7.0, 12.0, 4.0]}
    df = make_df(
        spark,
        split=["val"] * 4,
        row_id=[1, 2, 3, 4],
        report_date=[date(2020, 1, 1)] * 4,
        **values,
    )
    metrics_row = metrics.regression_metrics(df, ["split"]).first()
    assert metrics_row[2:] == pytest.approx((1.5, 1.870829, 37.5, 0.754386, 1.5))
    assert metrics.series_metrics(df, ["split"]).first()[2:] == pytest.approx(
        (200 / 3, 0.5, 1.5 / (14 / 3))
    )


def test_residual_normal_qq_matches_reference(spark, awkward_dir, as_if_huge):
    qq_pdf = (
        evaluation.residual_normal_qq(spark, awkward_dir)
        .toPandas()
        .sort_values(["run_id", "position"])
    )
    expected = run_sql(
        awkward_dir,
        """SELECT DISTINCT run_id, y - pred AS residual, row_id FROM model_predictions
        WHERE model = 'random_forest' AND split = 'val' AND isfinite(y - pred) ORDER BY ALL""",
    )
    assert qq_pdf["row_id"].tolist() == expected["row_id"].to_pylist()
    for _, run_pdf in qq_pdf.groupby("run_id"):
        size = len(run_pdf)
        probabilities = (np.arange(1, size + 1) - 0.3175) / (size + 0.365)
        probabilities[[0, -1]] = 1 - 0.5 ** (1 / size), 0.5 ** (1 / size)
        quantiles = [NormalDist().inv_cdf(probability) for probability in probabilities]
        assert run_pdf["normal_quantile"].tolist() == pytest.approx(quantiles)
        coefficients = (
            np.polyfit(quantiles, run_pdf["residual"], 1)
            if size > 1
            else [np.nan, np.nan]
        )
        np.testing.assert_allclose(
            run_pdf[["slope", "intercept"]], np.tile(coefficients, (size, 1))
        )
