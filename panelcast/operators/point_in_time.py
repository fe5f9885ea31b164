"""Point-in-time country features, computed as of each request's timestamp.

Requests are never joined directly to reports. Both are reduced to one row per country and day and unioned into a
single timeline, so each country has at most a few rows per calendar day regardless of report and request volume.
The results are then joined back to the requests.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from panelcast.columns import COUNTRY, REGION, ROW_ID, START_DATE, TARGET
from panelcast.functions.calendar import (
    calendar_parts,
    date_sort_key_nulls_last,
    ceil_to_day_number,
    season_flags,
)
from panelcast.functions.numeric import or_zero
from panelcast.functions.weather import temperature_flags
from panelcast.operators.frames import add_columns, aggregate, last_rows, alias_exprs
from panelcast.operators.lookup import join_lookup
from panelcast.operators.weather import get_latest_readings

WINDOW_DAYS = (7, 14, 21, 30, 60, 90)
SHORT_WINDOW_DAYS = (7, 30, 90)
RECENT_ROWS = (7, 30)
REQUEST_WEATHER = (
    "temperature",
    "temp_min",
    "temp_max",
    "humidity",
    "rainfall",
    "wind_speed",
)

# Reason codes for requests that cannot be served.
NO_TIME = "no_time"
NO_DATA = "no_data"

# ``_day`` is the exclusive cutoff: a request may only use reports from earlier days.
_QUERY_KEYS = (COUNTRY, "_day", "month")
_COUNTRY_WINDOW = f"PARTITION BY {COUNTRY} ORDER BY _day"


def sum_name(days: int) -> str:
    return f"cases_last_{days}d"


def mean_name(rows: int) -> str:
    return f"cases_{rows}d_rolling_mean"


def prepare_requests(requests: DataFrame) -> DataFrame:
    """Drop requests with a null ``predict_at``, then add calendar features and the cutoff day."""
    date_expr = "CAST(predict_at AS DATE)"
    calendar_exprs = {
        **calendar_parts(date_expr),
        **season_flags(date_expr),
        "_day": ceil_to_day_number("predict_at"),
    }
    return add_columns(requests.filter("predict_at IS NOT NULL"), calendar_exprs)


def distinct_queries(prepared_requests: DataFrame) -> DataFrame:
    """Return the distinct query keys of the prepared requests, as input for the ``add_*`` functions."""
    return prepared_requests.select(*_QUERY_KEYS).distinct()


def join_query_results(prepared_requests: DataFrame, results: DataFrame) -> DataFrame:
    return join_lookup(prepared_requests, results, _QUERY_KEYS).drop("_day")


def add_trailing_sums(
    queries: DataFrame, reports: DataFrame, window_days: Sequence[int] = WINDOW_DAYS
) -> DataFrame:
    """Add a trailing case total for each calendar-day window, and two week-over-week trends.

    If the baseline week has no cases, ``recent_trend`` is 0, while ``case_trend`` floors its denominator at 1.
    """
    daily_cases = aggregate(
        _dated_reports(reports), (COUNTRY, "_day"), {"_cases": f"sum({TARGET})"}
    )

    def build_sum_expr(start_offset: int, end_offset: int) -> str:
        return or_zero(
            f"sum(_cases) OVER ({_COUNTRY_WINDOW} RANGE BETWEEN {start_offset} PRECEDING AND {end_offset} PRECEDING)"
        )

    sum_exprs = {
        **{sum_name(days): build_sum_expr(days, 1) for days in window_days},
        "_week": build_sum_expr(7, 1),
        "_before": build_sum_expr(14, 8),
    }
    trend_exprs = {
        "recent_trend": "if(_before > 0, try_divide(_week - _before, _before), 0)",
        "case_trend": "(_week - _before) / greatest(_before, 1)",
    }
    return add_columns(
        _evaluate_as_of(queries, daily_cases, sum_exprs), trend_exprs
    ).drop("_cases", "_week", "_before")


def add_recent_means(
    queries: DataFrame, reports: DataFrame, sizes: Sequence[int] = RECENT_ROWS
) -> DataFrame:
    """Add rolling means of the country's latest reports: 0 if there are none, null if all their case counts are null."""
    # Cutoffs fall on day boundaries, so only the last ``max(sizes)`` rows of each day can be in a request's window.
    latest_per_day = last_rows(
        _dated_reports(reports), (COUNTRY, "_day"), (ROW_ID,), max(sizes)
    )
    mean_exprs = {
        mean_name(
            size
        ): f"avg({TARGET}) OVER ({_COUNTRY_WINDOW}, {ROW_ID} ROWS {size - 1} PRECEDING)"
        for size in sizes
    }
    end_of_day_means = add_columns(latest_per_day, mean_exprs).filter("recency = 1")
    end_of_day_means = end_of_day_means.selectExpr(
        COUNTRY, "_day", f"struct({', '.join(mean_exprs)}) AS _means"
    )
    latest_expr = f"last(_means, true) OVER ({_COUNTRY_WINDOW} RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    results = _evaluate_as_of(queries, end_of_day_means, {"_latest": latest_expr})
    results = add_columns(
        results, {name: f"nvl2(_latest, _latest.{name}, 0)" for name in mean_exprs}
    )
    return results.drop("_means", "_latest")


def add_month_mean(
    queries: DataFrame, reports: DataFrame, without_reports: str = "NULL"
) -> DataFrame:
    """Add the country's mean for the request's calendar month across all years, including reports after the request."""
    monthly_stats = aggregate(
        reports.selectExpr(COUNTRY, f"month({START_DATE}) AS month", TARGET),
        (COUNTRY, "month"),
        {"_mean": f"avg({TARGET})", "_reports": "count(*)"},
    )
    results = queries.join(monthly_stats, [COUNTRY, "month"], "left")
    mean_expr = f"nvl2(_reports, _mean, {without_reports})"
    return add_columns(results, {"historical_monthly_avg": mean_expr}).drop(
        "_mean", "_reports"
    )


def add_has_reports(queries: DataFrame, reports: DataFrame) -> DataFrame:
    """Add a ``has_reports`` flag indicating whether the country has any report with a start date."""
    results = queries.join(
        aggregate(_dated_reports(reports), (COUNTRY,), {"_reports": "count(*)"}),
        COUNTRY,
        "left",
    )
    return add_columns(results, {"has_reports": "_reports IS NOT NULL"}).drop(
        "_reports"
    )


def first_regions(reports: DataFrame) -> DataFrame:
    """Return the region of each country's earliest report."""
    first_region_expr = (
        f"min_by({REGION}, struct({date_sort_key_nulls_last(START_DATE)}, {ROW_ID}))"
    )
    return aggregate(reports, (COUNTRY,), {REGION: first_region_expr})


def latest_reports(reports: DataFrame) -> DataFrame:
    """Return all reports with the latest start date for each country."""
    valid_reports = reports.dropna(subset=[COUNTRY, START_DATE])
    latest_dates = aggregate(
        valid_reports, (COUNTRY,), {"_last_date": f"max({START_DATE})"}
    )
    return (
        join_lookup(valid_reports, latest_dates, (COUNTRY,))
        .filter(f"{START_DATE} = _last_date")
        .drop("_last_date")
    )


def build_short_features(requests: DataFrame, reports: DataFrame) -> DataFrame:
    """Build the features for a seven-day forecast. Requests that cannot be served are kept with a ``reason`` code."""
    prepared_requests = prepare_requests(requests)
    results = add_month_mean(
        add_trailing_sums(
            distinct_queries(prepared_requests), reports, SHORT_WINDOW_DAYS
        ),
        reports,
    )
    enriched_requests = join_query_results(
        prepared_requests, add_has_reports(results, reports)
    ).selectExpr(
        *requests.columns,
        *map(sum_name, SHORT_WINDOW_DAYS),
        "month",
        "day_of_year",
        "quarter",
        "historical_monthly_avg",
        "recent_trend",
        f"if(has_reports, NULL, '{NO_DATA}') AS reason",
    )
    requests_without_timestamp = add_columns(
        requests.filter("predict_at IS NULL"), {"reason": f"'{NO_TIME}'"}
    )
    return enriched_requests.unionByName(
        requests_without_timestamp, allowMissingColumns=True
    )


def build_full_features(
    requests: DataFrame, reports: DataFrame, readings: DataFrame
) -> DataFrame:
    """Build history, trend, season, latest weather and region features for timestamped requests, even for unknown countries."""
    prepared_requests = prepare_requests(requests)
    results = add_recent_means(
        add_trailing_sums(distinct_queries(prepared_requests), reports), reports
    )
    flag_exprs = temperature_flags()
    latest_weather = get_latest_readings(readings).selectExpr(
        COUNTRY, *REQUEST_WEATHER, *alias_exprs(flag_exprs)
    )
    results = (
        add_month_mean(results, reports, without_reports="0")
        .join(latest_weather, COUNTRY, "left")
        .join(first_regions(reports), COUNTRY, "left")
    )
    return join_query_results(prepared_requests, results).selectExpr(
        "request_id",
        f"{COUNTRY} AS location_code",
        *map(sum_name, WINDOW_DAYS),
        *map(mean_name, RECENT_ROWS),
        "case_trend",
        "month",
        "day_of_year",
        "quarter",
        "is_rainy_season",
        "historical_monthly_avg",
        *REQUEST_WEATHER,
        *flag_exprs,
        REGION,
    )


def add_forecast_label(
    queries: DataFrame, reports: DataFrame, days: int = 7
) -> DataFrame:
    """Add the forecast label: total cases reported over ``days`` days, starting on the request's cutoff day."""
    daily_cases = aggregate(
        _dated_reports(reports), (COUNTRY, "_day"), {"_cases": f"sum({TARGET})"}
    )
    label_expr = f"sum(_cases) OVER ({_COUNTRY_WINDOW} RANGE BETWEEN CURRENT ROW AND {days - 1} FOLLOWING)"
    return _evaluate_as_of(
        queries, daily_cases, {f"cases_next_{days}d": or_zero(label_expr)}
    ).drop("_cases")


def _dated_reports(reports: DataFrame) -> DataFrame:
    return reports.dropna(subset=[COUNTRY, START_DATE]).selectExpr(
        COUNTRY, f"unix_date({START_DATE}) AS _day", ROW_ID, TARGET
    )


def _evaluate_as_of(
    queries: DataFrame, daily_facts: DataFrame, window_exprs: dict[str, str]
) -> DataFrame:
    """Evaluate window expressions over the union of queries and daily facts, and return only the query rows."""
    timeline = add_columns(queries, {"_asked": "true"}).unionByName(
        daily_facts, allowMissingColumns=True
    )
    return add_columns(timeline, window_exprs).filter("_asked").drop("_asked")
