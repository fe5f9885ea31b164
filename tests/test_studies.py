"""Check backtests, per-area models and weather source selection against NumPy ridge regression."""

import numpy as np
import pytest

from panelcast.columns import MODEL_FEATURES, WEATHER_FLAGS, WEATHER_VALUES
from panelcast.models.bundle import Bundle
from panelcast.models.studies import NAIVE_FORECASTS, PAST_FEATURES
from panelcast.plans import studies, weather_sql
from panelcast.plans.features_sql import CURATED_FEATURES_SQL
from panelcast.plans.training_data_sql import TRAINING_DATA_SQL
from tests.support import (
    ridge_predictions,
    run_sql,
    get_test_data_dir,
    make_weekly_reports,
    write_tables,
)

FEATURES = list(MODEL_FEATURES)


@pytest.fixture(scope="module")
def matrix():
    with_areas_sql = f"SELECT t.*, iso_a0, region FROM ({TRAINING_DATA_SQL}) AS t JOIN case_reports USING (row_id)"
    return run_sql(get_test_data_dir("sf0.001"), with_areas_sql).to_pandas()


def standardise_features(pdf, train_pdf, features):
    scales = train_pdf[features].std(ddof=0).where(train_pdf[features].nunique() > 1, 1)
    return pdf.assign(**(pdf[features] - train_pdf[features].mean()) / scales)


def approx_mae_and_rmse(errors):
    return pytest.approx(
        (np.abs(errors).mean(), np.sqrt((errors**2).mean())), rel=1e-7, abs=1e-4
    )


def test_backtest_predicts_each_year_from_prior_years(spark):
    pdf = (
        run_sql(get_test_data_dir("sf0.001"), CURATED_FEATURES_SQL)
        .to_pandas()
        .rename(columns={"dengue_total": "y"})
    )
    pdf = pdf.dropna(subset=["y", "calendar_start_date"])
    features = list(PAST_FEATURES)
    rows = studies.backtest_by_year(spark, get_test_data_dir("sf0.001")).collect()
    assert len(rows) == 3 * (pdf["year"].nunique() - 1)
    for row in rows:
        train_pdf, test_pdf = (
            pdf[pdf["year"] < row["test_year"]],
            pdf[pdf["year"] == row["test_year"]],
        )
        ridge_preds = ridge_predictions(
            *(
                standardise_features(split_pdf, train_pdf, features)
                for split_pdf in (train_pdf, test_pdf)
            ),
            features,
        )
        preds = (
            test_pdf[NAIVE_FORECASTS[row["model"]]]
            if row["model"] != "ridge"
            else ridge_preds.clip(min=0)
        )
        assert (row["n_train"], row["n_test"]) == (len(train_pdf), len(test_pdf))
        assert (row["mae"], row["rmse"]) == approx_mae_and_rmse(test_pdf["y"] - preds)


def test_backtest_is_empty_for_single_year(spark, tmp_path):
    assert studies.backtest_by_year(
        spark, write_tables(tmp_path, case_reports=make_weekly_reports([1, 2]))
    ).isEmpty()


def test_each_area_model_is_fitted_on_its_own_training_rows(spark, matrix):
    rows = studies.compare_area_models(spark, get_test_data_dir("sf0.001")).collect()
    assert len(rows) == sum(
        matrix.groupby([area_col, "split"]).ngroups for area_col in ("iso_a0", "region")
    )
    all_train_pdf = matrix[matrix["split"] == "train"]
    for row in rows:
        area_pdf = matrix[
            matrix["region" if row["area_level"] == "region" else "iso_a0"]
            == row["area"]
        ]
        train_pdf, split_pdf = (
            area_pdf[area_pdf["split"] == split] for split in ("train", row["split"])
        )
        area_errors, overall_errors = (
            split_pdf["y"] - ridge_predictions(fit_pdf, split_pdf, FEATURES)
            for fit_pdf in (train_pdf, all_train_pdf)
        )
        assert (row["n"], row["n_train"]) == (len(split_pdf), len(train_pdf))
        assert (row["overall_mae"], row["overall_rmse"]) == approx_mae_and_rmse(
            overall_errors
        )
        assert (row["area_mae"], row["area_rmse"]) == (
            approx_mae_and_rmse(area_errors) if len(train_pdf) else (None, None)
        )


def test_saves_weather_source_with_lowest_validation_error(spark, matrix, folder):
    sql_by_source = {
        "normals": weather_sql.SEASONAL_WEATHER_PER_REPORT_SQL,
        "observed": weather_sql.MONTHLY_WEATHER_PER_REPORT_SQL,
        "snapshot": weather_sql.SNAPSHOT_WEATHER_PER_REPORT_SQL,
    }
    results_pdf = studies.compare_weather_sources(
        spark, get_test_data_dir("sf0.001"), folder.path
    ).toPandas()
    results_pdf, weather_cols = results_pdf.set_index(["source", "split"]), [
        *WEATHER_VALUES,
        *WEATHER_FLAGS,
    ]
    for source, reference_sql in sql_by_source.items():
        weather_pdf = (
            run_sql(get_test_data_dir("sf0.001"), reference_sql)
            .to_pandas()[["row_id", *weather_cols]]
            .fillna(0)
        )
        pdf = matrix.drop(columns=weather_cols).merge(weather_pdf)
        pdf = standardise_features(pdf, pdf[pdf["split"] == "train"], weather_cols)
        for split, split_pdf in pdf.groupby("split"):
            errors = split_pdf["y"] - ridge_predictions(
                pdf[pdf["split"] == "train"], split_pdf, FEATURES
            )
            assert tuple(
                results_pdf.loc[(source, split), ["mae", "rmse"]]
            ) == approx_mae_and_rmse(errors)
    best_source = results_pdf.xs("val", level="split")["mae"].idxmin()
    assert {source for source, _ in results_pdf.index[results_pdf["selected"]]} == {
        best_source
    }
    assert Bundle.load(folder / "model").metadata["weather_source"] == best_source
