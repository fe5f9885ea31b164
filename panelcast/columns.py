"""Column names and column groups for the case reports and their derived tables."""

ROW_ID = "row_id"
COUNTRY = "iso_a0"
REGION = "region"
LOCATION_ID = "location_id"
START_DATE = "calendar_start_date"
END_DATE = "calendar_end_date"
TARGET = "dengue_total"

WEATHER_VALUES = (
    "temperature",
    "temp_min",
    "temp_max",
    "humidity",
    "pressure",
    "wind_speed",
    "rainfall",
)
TEMPERATURE_FLAGS = ("temp_optimal", "temp_too_cold", "temp_too_hot")
WEATHER_FLAGS = (*TEMPERATURE_FLAGS, "humidity_high")
CYCLICAL_FEATURES = ("month_sin", "month_cos", "day_of_year_sin", "day_of_year_cos")

# Lag offsets and window sizes are in rows (reports), not days, despite the "d" suffix in the column names.
ALL_LAGS = (1, 2, 3, 4, 5, 6, 7, 14, 21, 30, 60, 90, 180, 365)
ALL_WINDOW_SIZES = (7, 14, 21, 30, 60, 90, 180, 365)
CURATED_LAGS = (1, 7, 14, 30, 90, 365)
CURATED_WINDOW_SIZES = (7, 14, 30, 90)


def lag_name(offset: int) -> str:
    return f"cases_lag_{offset}d"


def rolling_name(statistic: str, window_size: int) -> str:
    return f"cases_rolling_{statistic}_{window_size}d"


def encoded_name(column: str) -> str:
    return f"{column}_encoded"


CURATED_HISTORY_FEATURES = (
    *(lag_name(offset) for offset in CURATED_LAGS),
    *(
        rolling_name(statistic, size)
        for size in CURATED_WINDOW_SIZES
        for statistic in ("mean", "std")
    ),
)
TREND_FEATURES = (
    "cases_wow_change",
    "cases_wow_abs_change",
    "cases_7d_vs_30d",
    "cases_7d_vs_30d_pct",
    "cases_30d_vs_90d",
    "cases_30d_vs_90d_pct",
    "cases_acceleration",
)

# The 50 numeric features of the curated table, in schema order.
CURATED_FEATURES = (
    "year",
    "month",
    "quarter",
    "day_of_year",
    "is_rainy_season",
    *CYCLICAL_FEATURES,
    "period_length",
    *CURATED_HISTORY_FEATURES,
    *TREND_FEATURES,
    "historical_monthly_avg",
    "historical_monthly_max",
    "cases_same_month_prev_year",
    "cases_to_historical_monthly_avg",
    "location_avg_cases",
    "cases_per_day",
    "country_total_cases",
    "country_avg_cases",
    *WEATHER_VALUES,
    *WEATHER_FLAGS,
)
CURATED_INTEGER_FEATURES = (
    "year",
    "month",
    "quarter",
    "day_of_year",
    "is_rainy_season",
    "period_length",
    *WEATHER_FLAGS,
)
CURATED_COLUMNS = (COUNTRY, START_DATE, TARGET, REGION, *CURATED_FEATURES)

CATEGORICAL_COLUMNS = (COUNTRY, REGION)
MODEL_FEATURES = (*CURATED_FEATURES, *map(encoded_name, CATEGORICAL_COLUMNS))

# Columns that are screened for outliers and winsorized before training.
SCREENED_LAGS = (1, 7, 14, 30)
SCREENED_COLUMNS = (
    TARGET,
    "is_rainy_season",
    *CYCLICAL_FEATURES,
    *map(lag_name, SCREENED_LAGS),
)

# Target leakage: these features use the current row's count or future rows, so they are not valid for forecasting.
LEAKING_FEATURES = (
    "cases_wow_change",
    "cases_wow_abs_change",
    "cases_acceleration",
    "cases_to_historical_monthly_avg",
    "location_avg_cases",
    "cases_per_day",
    "country_total_cases",
    "country_avg_cases",
)
