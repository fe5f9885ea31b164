"""Tests for time series forecasters, the seven-day forecast and the isolation forest on synthetic and held-out data."""

from datetime import date, timedelta

import numpy as np
import pytest

from panelcast.models import forecasters
from panelcast.models.isolation import IsolationForest
from panelcast.operators.splits import SplitSizes
from panelcast.plans import forecasts, outliers, outliers_sql, requests
from panelcast.plans.common_sql import REPORTS
from panelcast.plans.requests_sql import SHORT_REQUEST_FEATURES_SQL
from tests.support import assert_same_rows, column, make_df, run_sql, get_test_data_dir

parametrize_forecasters = pytest.mark.parametrize(
    "job",
    [forecasts.seasonal_forecast, forecasts.autoregressive_forecast],
    ids=["seasonal", "autoregressive"],
)


def run_forecaster(spark, forecaster, **series):
    names = [name for name, values in series.items() for _ in values]
    dates = [
        date(2018, 1, 1) + timedelta(days=day)
        for values in series.values()
        for day in range(len(values))
    ]
    df = make_df(
        spark,
        series=names,
        ds=dates,
        y=np.concatenate(list(series.values()), dtype=float),
    )
    return dict(list(forecaster(df).toPandas().sort_values("ds").groupby("series")))


def unexplained_variance_ratio(pdf):
    return ((pdf["y"] - pdf["pred"]) ** 2).mean() / pdf["y"].var(ddof=0)


def test_seasonal_forecaster_recovers_trend_and_multiplicative_seasonality(spark):
    day = np.arange(1500)
    cases = (100 + 0.1 * day) * (
        1 + 0.5 * np.sin(2 * np.pi * day / 365.25) + 0.1 * np.cos(2 * np.pi * day / 7)
    )
    forecast_pdf = run_forecaster(spark, forecasters.seasonal, planted=cases)["planted"]
    assert (
        unexplained_variance_ratio(forecast_pdf[forecast_pdf["split"] != "train"])
        < 0.01
    )


def test_autoregressive_forecaster_recovers_differencing_orders(spark):
    noise = np.random.default_rng(3).normal(size=600)
    seasonal_series = 50 + 20 * np.sin(2 * np.pi * np.arange(600) / 12) + noise
    results = run_forecaster(
        spark,
        forecasters.autoregressive,
        seasons=seasonal_series,
        walk=np.cumsum(noise + 0.5),
    )
    assert results["seasons"].iloc[0][["d", "seasonal_d"]].tolist() == [0, 1]
    assert (
        unexplained_variance_ratio(
            results["seasons"][results["seasons"]["split"] != "train"]
        )
        < 0.05
    )
    assert results["walk"].iloc[0][["d", "seasonal_d"]].tolist() == [1, 0]


@pytest.mark.parametrize(
    "forecaster", [forecasters.seasonal, forecasters.autoregressive]
)
def test_forecasters_handle_degenerate_series_and_do_not_leak_held_out_data(
    spark, forecaster
):
    noise = np.random.default_rng(4).poisson(9, 100)
    edge_cases = {
        "flat": [4] * 100,
        "zero": [0] * 100,
        "line": range(100),
        "explosive": 1.5 ** np.arange(100),
    }
    results = run_forecaster(
        spark,
        forecaster,
        **edge_cases,
        one=[3],
        short=range(10),
        a=noise,
        b=[*noise[:70], *[999] * 30],
    )
    for name in edge_cases:
        assert (
            results[name]["fitted"].all()
            and np.isfinite(results[name]["pred"].iloc[40:]).all()
        )
    np.testing.assert_allclose(results["flat"]["pred"].iloc[40:], 4)
    assert results["one"]["pred"].isna().all()
    assert set(results["short"]["pred"]) == {3} and not results["short"]["fitted"].any()
    np.testing.assert_array_equal(results["a"]["pred"], results["b"]["pred"])


@parametrize_forecasters
def test_in_sample_fit_beats_mean_baseline_for_most_series(spark, job):
    forecast_df = job(spark, get_test_data_dir("sf0.01"))
    totals_sql = f"""SELECT series, calendar_start_date AS ds, sum(clipped) AS y FROM (
        SELECT calendar_start_date, w.dengue_total AS clipped, unnest(['all', 'country:' || iso_a0]) AS series
        FROM case_reports JOIN ({outliers_sql.WINSORIZED_SQL}) AS w USING (row_id)
    ) WHERE series NOTNULL AND ds NOTNULL AND clipped NOTNULL GROUP BY ALL"""
    assert_same_rows(
        forecast_df.select("series", "ds", "y"),
        run_sql(get_test_data_dir("sf0.01"), totals_sql),
    )
    train_series = [
        pdf
        for _, pdf in forecast_df.where("split = 'train'").toPandas().groupby("series")
        if len(pdf) >= 60
    ]
    assert all(pdf["fitted"].all() for pdf in train_series)
    assert (
        np.mean([unexplained_variance_ratio(pdf) < 0.9 for pdf in train_series]) > 0.7
    )


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_next_week_forecast_beats_mean_baseline_on_held_out_requests(spark, scale):
    labels_sql = f"""SELECT request_id, coalesce(sum(y), 0) AS label
        FROM ({SHORT_REQUEST_FEATURES_SQL}) AS request LEFT JOIN {REPORTS} AS report ON report.iso_a0 = request.iso_a0
            AND calendar_start_date >= predict_at AND calendar_start_date < predict_at + INTERVAL 7 DAY
        GROUP BY request_id, predict_at ORDER BY predict_at, request_id"""
    forecast_pdf = requests.next_week_forecast(
        spark, get_test_data_dir(scale)
    ).toPandas()
    labeled_pdf = (
        run_sql(get_test_data_dir(scale), labels_sql)
        .to_pandas()
        .merge(forecast_pdf, how="left")
    )
    assert len(labeled_pdf) == len(forecast_pdf) and labeled_pdf[
        "cases_next_7d"
    ].equals(labeled_pdf["label"])
    n_train = SplitSizes.of(len(labeled_pdf)).train
    train_pdf = labeled_pdf[:n_train]
    holdout_pdf = labeled_pdf[n_train:]
    assert set(train_pdf["split"]) == {"train"} and set(holdout_pdf["split"]) == {
        "val",
        "test",
    }
    assert (labeled_pdf["pred"] >= 0).all()
    assert (holdout_pdf["label"] - holdout_pdf["pred"]).abs().mean() < 0.6 * (
        holdout_pdf["label"] - train_pdf["label"].mean()
    ).abs().mean()


def test_injected_anomalies_score_highest_regardless_of_partitioning(spark):
    x, y = np.random.default_rng(5).normal(size=(2, 1000))
    x[:5], y[:5] = [30, -30, 25, -40, 50], [40, 35, -30, -25, 20]
    df = make_df(spark, row_id=range(1000), x=x, y=y)
    forest = IsolationForest(("x", "y"), trees=30)
    scores = column(forest.score(df), "score")
    assert set(np.argsort(scores)[-5:]) == set(range(5))
    assert 0 < min(scores) and max(scores) < 1
    assert column(forest.score(df.repartition(3)), "score") == scores


@pytest.mark.parametrize("size", [0, 1, 40])
def test_identical_rows_are_not_flagged_as_outliers(spark, size):
    flags_df = IsolationForest(("x",), trees=3).flag(
        spark.range(size).selectExpr("id AS row_id", "1D AS x")
    )
    assert column(flags_df, "is_outlier_if") == [False] * size


def test_highest_case_counts_are_flagged_and_removed(spark, folder):
    flags_pdf = outliers.isolation_outliers(
        spark, get_test_data_dir("sf0.01")
    ).toPandas()
    assert flags_pdf["is_outlier_if"].equals(
        flags_pdf["score"] > flags_pdf["score"].quantile(0.9)
    )
    assert 0.09 <= flags_pdf["is_outlier_if"].mean() <= 0.1
    top_reports_pdf = run_sql(
        get_test_data_dir("sf0.01"),
        f"SELECT row_id FROM {REPORTS} ORDER BY y DESC LIMIT 20",
    ).to_pandas()
    assert flags_pdf.merge(top_reports_pdf)["is_outlier_if"].mean() >= 0.9

    summary = (
        outliers.treat_outliers(spark, get_test_data_dir("sf0.01"), folder.path)
        .first()
        .asDict()
    )
    n_iqr_outliers, n_zscore_outliers = (
        run_sql(
            get_test_data_dir("sf0.01"),
            f"SELECT n_outliers FROM ({sql}) WHERE feature = 'dengue_total'",
        )[0][0].as_py()
        for sql in (outliers_sql.IQR_OUTLIERS_SQL, outliers_sql.ZSCORE_OUTLIERS_SQL)
    )
    n_flagged = flags_pdf["is_outlier_if"].sum()
    assert list(summary.values()) == [
        20000,
        n_iqr_outliers,
        n_zscore_outliers,
        n_flagged,
        20000,
        20000,
        20000 - n_flagged,
    ]
    assert folder.children() == ["winsorized", "with_logs", "without_flagged"]
