"""Enrich reports with observed weather, falling back to seasonal climate normals."""

from pyspark.sql import DataFrame

from panelcast.columns import COUNTRY, START_DATE, WEATHER_VALUES
from panelcast.functions.literals import double, text
from panelcast.functions.weather import weather_flags
from panelcast.operators.frames import (
    add_columns,
    aggregate,
    alias_exprs,
    get_latest_records,
    with_columns,
)
from panelcast.operators.lookup import join_lookup

OBSERVED_SOURCE = "WeatherAPI.com"
SEASONAL_SOURCE = "Seasonal Climate Pattern"

# Day of the month whose observation represents the whole month.
OBSERVATION_DAY = 15

# Fallback weather in degrees Celsius, mm, percent, hPa and m/s: for a month without a climate normal, for the values
# that normals do not cover, and for a country without a current reading.
DEFAULT_CLIMATE_NORMAL = {"temperature": 27.0, "precipitation": 100.0}
DEFAULT_ATMOSPHERE = {"humidity": 70.0, "pressure": 1013.25, "wind_speed": 5.0}
DEFAULT_READING = {"temperature": 25.0, "humidity": 70.0, "rainfall": 0.0}

IMPUTED_COLUMNS = ("temperature", "humidity", "rainfall")
COUNTRY_MONTH = (COUNTRY, "year", "month")
RESPONSE_ORDER = ("fetched_at", "response_id")

_START_MONTH = {"year": f"year({START_DATE})", "month": f"month({START_DATE})"}


def seasonal_weather(normals: DataFrame, month_expr: str) -> dict[str, str]:
    """Return SQL expressions for the seven weather columns given a month number. All are null for a null month.

    The twelve normals are inlined as literals, so the expressions need no join and work on streaming DataFrames.
    """
    normals_by_month = {
        row["month_no"]: row
        for row in normals.filter("month_no BETWEEN 1 AND 12").take(12)
    }

    def build_lookup_expr(column: str) -> str:
        values = (
            normals_by_month.get(month, DEFAULT_CLIMATE_NORMAL)[column]
            for month in range(1, 13)
        )
        return f"get(array({', '.join(map(double, values))}), {month_expr} - 1)"

    return {
        **dict.fromkeys(
            ("temperature", "temp_min", "temp_max"), build_lookup_expr("temperature")
        ),
        **{
            name: f"nvl2({month_expr}, {double(value)}, NULL)"
            for name, value in DEFAULT_ATMOSPHERE.items()
        },
        "rainfall": build_lookup_expr("precipitation"),
    }


def add_seasonal_weather(reports: DataFrame, normals: DataFrame) -> DataFrame:
    """Add the start month's climate normals and weather flags. Weather values are null if country or date is null."""
    weather = seasonal_weather(normals, f"nvl2({COUNTRY}, month({START_DATE}), NULL)")
    return add_columns(
        reports,
        {**weather, **weather_flags(weather["temperature"], weather["humidity"])},
    )


def add_coordinates(df: DataFrame, coordinates: DataFrame) -> DataFrame:
    return join_lookup(df, coordinates.select(COUNTRY, "lat", "lon"), (COUNTRY,))


def country_months(reports: DataFrame) -> DataFrame:
    """Count reports per country and start month. Undated reports are grouped under a null month."""
    with_month = add_columns(
        reports.dropna(subset=[COUNTRY]).select(COUNTRY, START_DATE), _START_MONTH
    )
    return aggregate(with_month, COUNTRY_MONTH, {"n_reports": "count(*)"})


def build_fetch_plan(
    reports: DataFrame, coordinates: DataFrame, responses: DataFrame
) -> DataFrame:
    """List the request coordinates and date per country-month, flagging requests with no successful response yet."""
    success_counts = aggregate(
        filter_mid_month(responses.filter("status = 200")),
        COUNTRY_MONTH,
        {"answers": "count(*)"},
    )
    months = add_coordinates(
        country_months(reports.dropna(subset=[START_DATE])), coordinates
    )
    return months.join(success_counts, list(COUNTRY_MONTH), "left").selectExpr(
        *COUNTRY_MONTH,
        "n_reports",
        f"string(make_date(year, month, {OBSERVATION_DAY})) AS request_day",
        "lat",
        "lon",
        "lat IS NOT NULL AND answers IS NULL AS needs_fetch",
    )


def monthly_weather(
    reports: DataFrame,
    observations: DataFrame,
    coordinates: DataFrame,
    normals: DataFrame,
) -> DataFrame:
    """Select one whole record per country-month: the latest mid-month observation, or else the climate normal.

    Observations are used only for countries with coordinates. The null month (undated reports) has null weather.
    """
    observed = add_columns(
        get_latest_records(
            filter_mid_month(observations), COUNTRY_MONTH, RESPONSE_ORDER
        ).join(coordinates, COUNTRY, "left_semi"),
        {
            "pressure": double(DEFAULT_ATMOSPHERE["pressure"]),
            "weather_source": text(OBSERVED_SOURCE),
        },
    )
    fallback_exprs = {
        **seasonal_weather(normals, "month"),
        "weather_source": f"nvl2(month, {text(SEASONAL_SOURCE)}, NULL)",
    }
    weather_exprs = {
        name: f"nvl2(response_id, {name}, {sql})"
        for name, sql in fallback_exprs.items()
    }
    months = country_months(reports).join(observed, list(COUNTRY_MONTH), "left")
    return months.selectExpr(*COUNTRY_MONTH, "n_reports", *alias_exprs(weather_exprs))


def impute_country_means(monthly: DataFrame) -> DataFrame:
    """Impute nulls with the country's report-level mean, computed from monthly values weighted by ``n_reports``."""
    country_window = f"OVER (PARTITION BY {COUNTRY})"
    means = {
        name: f"try_divide(sum({name} * n_reports) {country_window}, sum(nvl2({name}, n_reports, 0)) {country_window})"
        for name in IMPUTED_COLUMNS
    }
    return with_columns(
        monthly, {name: f"coalesce({name}, {mean})" for name, mean in means.items()}
    )


def add_monthly_weather(reports: DataFrame, monthly: DataFrame) -> DataFrame:
    """Impute nulls in the output of :func:`monthly_weather` and join it to reports, with weather source and flags.

    Undated reports match an all-null record, so they get only the imputed country means.
    """
    imputed = impute_country_means(monthly).selectExpr(
        COUNTRY,
        "make_date(year, month, 1) AS _month_start",
        *WEATHER_VALUES,
        "weather_source",
    )
    with_join_key = add_columns(
        reports, {"_month_start": f"trunc({START_DATE}, 'month')"}
    )
    return add_columns(
        join_lookup(with_join_key, imputed, (COUNTRY, "_month_start")).drop(
            "_month_start"
        ),
        weather_flags(),
    )


def get_latest_readings(readings: DataFrame) -> DataFrame:
    return get_latest_records(readings, (COUNTRY,), RESPONSE_ORDER)


def add_snapshot_weather(
    reports: DataFrame, readings: DataFrame, coordinates: DataFrame
) -> DataFrame:
    """Join each country's latest reading to its reports regardless of date, falling back to fixed defaults."""
    snapshot = (
        get_latest_readings(readings)
        .join(coordinates, COUNTRY, "left_semi")
        .select(COUNTRY, *WEATHER_VALUES)
    )
    defaults = {
        name: f"nvl2({COUNTRY}, coalesce({name}, {double(value)}), NULL)"
        for name, value in DEFAULT_READING.items()
    }
    return add_columns(
        with_columns(join_lookup(reports, snapshot, (COUNTRY,)), defaults),
        weather_flags(),
    )


def filter_mid_month(responses: DataFrame) -> DataFrame:
    """Filter responses or observations to ``OBSERVATION_DAY``, and add ``year`` and ``month`` columns."""
    mid_month = responses.filter(f"day(request_date) = {OBSERVATION_DAY}")
    return add_columns(
        mid_month, {"year": "year(request_date)", "month": "month(request_date)"}
    )
