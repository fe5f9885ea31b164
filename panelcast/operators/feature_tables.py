"""Build the curated feature table used for training and the wide table containing all features."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame

from panelcast import columns
from panelcast.columns import (
    COUNTRY,
    END_DATE,
    LOCATION_ID,
    REGION,
    ROW_ID,
    START_DATE,
    TARGET,
)
from panelcast.functions.calendar import period_features
from panelcast.functions.numeric import is_finite, or_zero
from panelcast.operators import history, weather
from panelcast.operators.areas import area_context
from panelcast.operators.frames import (
    add_columns,
    fill_zero,
    alias_exprs,
    numeric_columns,
)
from panelcast.operators.slices import PartitionLayout
from panelcast.session import run_concurrently


def add_period_features(reports: DataFrame) -> DataFrame:
    return add_columns(reports, period_features(START_DATE, END_DATE, TARGET))


def add_area_context(df: DataFrame, reports: DataFrame) -> DataFrame:
    """Add the same-date total and all-time mean for each row's country and region, computed from ``reports``."""
    jobs = [
        partial(area_context, reports, COUNTRY, "country"),
        partial(area_context, reports, REGION, "region"),
    ]
    country_context, region_context = run_concurrently(reports.sparkSession, jobs)
    return region_context.attach_to(country_context.attach_to(df))


def filter_trainable(reports: DataFrame) -> DataFrame:
    """Keep reports with a finite case count and a non-null start date."""
    return reports.filter(f"{is_finite(TARGET)} AND {START_DATE} IS NOT NULL")


def curated_history_features() -> list[history.FeatureFamily]:
    """Return the curated feature families derived from each location's own reports."""
    return [
        history.lag_features(columns.CURATED_LAGS),
        history.rolling(columns.CURATED_WINDOW_SIZES, ("mean", "std")),
        history.change_features(),
        history.moving_mean_diff_features(),
        history.seasonal_features(),
        history.previous_year_features(),
        history.cumulative_features(),
    ]


def build_curated_table(
    reports: DataFrame,
    add_weather: Callable[[DataFrame], DataFrame],
    extra_columns: Sequence[str] = (),
) -> DataFrame:
    """Build ``row_id`` and the 54 curated columns for every report, including incomplete and duplicate ones.

    Null features are filled with 0; null case counts and infinities are preserved. ``extra_columns`` lists
    additional report columns to append to the output.
    """
    df = reports.selectExpr(
        *dict.fromkeys(
            (
                ROW_ID,
                COUNTRY,
                REGION,
                LOCATION_ID,
                START_DATE,
                END_DATE,
                TARGET,
                *extra_columns,
            )
        )
    )
    country_context, layout = run_concurrently(
        reports.sparkSession,
        [
            partial(area_context, reports, COUNTRY, "country"),
            partial(PartitionLayout.of, reports, history.PLACE_PANEL.ordering),
        ],
    )
    df = history.add_history_features(
        country_context.attach_to(df),
        history.PLACE_PANEL,
        *curated_history_features(),
        layout=layout,
    )
    return with_weather(add_period_features(df), add_weather, extra_columns)


def with_weather(
    df: DataFrame,
    add_weather: Callable[[DataFrame], DataFrame],
    extra_columns: Sequence[str] = (),
) -> DataFrame:
    """Add or replace the weather columns and select the curated schema, filling null features with 0."""
    df = add_weather(df.drop(*columns.WEATHER_VALUES, *columns.WEATHER_FLAGS))
    feature_exprs = {name: or_zero(name) for name in columns.CURATED_FEATURES}
    return df.selectExpr(
        ROW_ID,
        COUNTRY,
        START_DATE,
        TARGET,
        REGION,
        *alias_exprs(feature_exprs),
        *extra_columns,
    )


def build_key_features(reports: DataFrame, normals: DataFrame) -> DataFrame:
    """Build only the curated recent-case and weather columns, which is much cheaper than the full table."""
    families = (history.lag_features((7,)), history.rolling((7, 30), ("mean",)))
    df = history.add_history_features(
        reports.select(ROW_ID, COUNTRY, LOCATION_ID, START_DATE, TARGET),
        history.PLACE_PANEL,
        *families,
    )
    feature_names = [
        "temperature",
        "humidity",
        "rainfall",
        *(name for family in families for name in family.columns),
    ]
    return fill_zero(
        weather.add_seasonal_weather(df, normals).selectExpr(
            ROW_ID, TARGET, *feature_names
        ),
        feature_names,
    )


def build_screened_features(reports: DataFrame) -> DataFrame:
    """Build only the ten curated columns that are screened for outliers, all as doubles."""
    df = reports.select(ROW_ID, LOCATION_ID, START_DATE, END_DATE, TARGET)
    df = add_period_features(
        history.add_history_features(
            df, history.PLACE_PANEL, history.lag_features(columns.SCREENED_LAGS)
        )
    )
    feature_exprs = {
        name: f"double({or_zero(name)})"
        for name in columns.SCREENED_COLUMNS
        if name != TARGET
    }
    return df.selectExpr(ROW_ID, TARGET, *alias_exprs(feature_exprs))


def build_wide_table(reports: DataFrame) -> DataFrame:
    """Add all 81 calendar, history and area features to the reports, filling nulls with 0.

    Reports missing a case count or start date contribute to other rows' features before being dropped.
    """
    df = history.add_history_features(
        reports,
        history.PLACE_PANEL,
        history.lag_features(columns.ALL_LAGS),
        history.rolling(columns.ALL_WINDOW_SIZES),
        history.change_features(),
        history.moving_mean_diff_features(),
        history.seasonal_features(),
        history.quarterly_features(),
        history.previous_year_features(),
        history.cumulative_features(),
    )
    df = add_period_features(add_area_context(filter_trainable(df), reports))
    return fill_zero(df, numeric_columns(df, exclude=reports.columns))
