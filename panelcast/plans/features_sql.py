"""DuckDB reference queries for the feature jobs."""

from panelcast.columns import ALL_WINDOW_SIZES, ALL_LAGS, CURATED_FEATURES
from panelcast.plans.common_sql import REPORTS, expand_template
from panelcast.plans.weather_sql import (
    MONTHLY_WEATHER_PER_REPORT_SQL,
    SEASONAL_WEATHER_PER_REPORT_SQL,
)

_ORDER = "ORDER BY calendar_start_date NULLS LAST, row_id"
_PLACE_WINDOW = f"PARTITION BY location_id {_ORDER}"
_EXPANDING_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
_ROLLING_FRAME = "ROWS BETWEEN @ PRECEDING AND 1 PRECEDING"

CALENDAR_FEATURES_SQL = f"""
SELECT row_id, year(d)::INT AS year, month(d)::INT AS month, day(d)::INT AS day, dayofyear(d)::INT AS day_of_year,
    quarter(d)::INT AS quarter, week(d)::INT AS week, (isodow(d) - 1)::INT AS day_of_week,
    coalesce(isodow(d) > 5, false)::INT AS is_weekend, (calendar_end_date - d + 1)::INT AS period_length,
    coalesce(month(d) BETWEEN 6 AND 10, false)::INT AS is_rainy_season, 1 - is_rainy_season AS is_dry_season,
    sin(2 * pi() * month(d) / 12) AS month_sin, cos(2 * pi() * month(d) / 12) AS month_cos,
    sin(2 * pi() * dayofyear(d) / 365) AS day_of_year_sin, cos(2 * pi() * dayofyear(d) / 365) AS day_of_year_cos,
    y / nullif(period_length + 1, 0) AS cases_per_day
FROM (SELECT *, calendar_start_date AS d FROM {REPORTS})
"""

PLACE_LAGS_SQL = f"""
SELECT row_id, location_id, {expand_template("coalesce(lag(y, @) OVER place, 0) AS cases_lag_@d", ALL_LAGS)},
    cases_lag_365d AS cases_same_month_prev_year, cases_lag_365d AS cases_same_quarter_prev_year
FROM {REPORTS} WINDOW place AS ({_PLACE_WINDOW})
"""

_ROLLING_STATS_TEMPLATE = f"""avg(y) OVER ({_PLACE_WINDOW} {_ROLLING_FRAME}) AS cases_rolling_mean_@d,
    sum(y) OVER ({_PLACE_WINDOW} {_ROLLING_FRAME}) AS cases_rolling_sum_@d,
    max(y) OVER ({_PLACE_WINDOW} {_ROLLING_FRAME}) AS cases_rolling_max_@d,
    coalesce(stddev_samp(y) OVER ({_PLACE_WINDOW} {_ROLLING_FRAME}), 0) AS cases_rolling_std_@d"""

PLACE_ROLLING_STATS_SQL = f"SELECT row_id, location_id, {expand_template(_ROLLING_STATS_TEMPLATE, ALL_WINDOW_SIZES)} FROM {REPORTS}"

PLACE_TRENDS_SQL = f"""
WITH known AS (
    SELECT *, last_value(y IGNORE NULLS) OVER ({_PLACE_WINDOW}) AS f,
        {expand_template(f"avg(y) OVER ({_PLACE_WINDOW} {_ROLLING_FRAME}) AS m@", (7, 30, 90))}
    FROM {REPORTS}
),
earlier AS (
    SELECT *, lag(f) OVER place AS g, lag(y) OVER place AS y1, lag(y, 2) OVER place AS y2
    FROM known WINDOW place AS ({_PLACE_WINDOW})
)
SELECT row_id, location_id,
    CASE WHEN f ISNULL OR g ISNULL OR (f = 0 AND g = 0) THEN 0 WHEN g = 0 THEN sign(f) * 'inf'::DOUBLE
        ELSE f / g - 1 END AS cases_wow_change,
    coalesce(y - y1, 0) AS cases_wow_abs_change,
    coalesce(m7 - m30, 0) AS cases_7d_vs_30d,
    coalesce(100 * (m7 - m30) / nullif(m30 + 1, 0), 0) AS cases_7d_vs_30d_pct,
    coalesce(m30 - m90, 0) AS cases_30d_vs_90d,
    coalesce(100 * (m30 - m90) / nullif(m90 + 1, 0), 0) AS cases_30d_vs_90d_pct,
    coalesce(y - y2, 0) AS cases_acceleration
FROM earlier
"""

SEASONAL_HISTORY_SQL = f"""
SELECT row_id, location_id,
    coalesce(avg(dated_y) OVER same_month, 0) AS historical_monthly_avg,
    coalesce(avg(dated_y) OVER same_quarter, 0) AS historical_quarterly_avg,
    coalesce(max(dated_y) OVER same_month, 0) AS historical_monthly_max,
    coalesce(y / nullif(historical_monthly_avg + 1, 0), 0) AS cases_to_historical_monthly_avg
FROM (SELECT *, CASE WHEN calendar_start_date NOTNULL THEN y END AS dated_y FROM {REPORTS})
WINDOW same_month AS (PARTITION BY location_id, month(calendar_start_date) {_ORDER} {_EXPANDING_FRAME}),
    same_quarter AS (PARTITION BY location_id, quarter(calendar_start_date) {_ORDER} {_EXPANDING_FRAME})
"""

PLACE_RUNNING_TOTALS_SQL = f"""
SELECT row_id, location_id, CASE WHEN y NOTNULL THEN sum(y) OVER place END AS location_total_cases,
    avg(y) OVER place AS location_avg_cases
FROM {REPORTS} WINDOW place AS ({_PLACE_WINDOW})
"""

AREA_CONTEXT_SQL = f"""
SELECT row_id,
    CASE WHEN iso_a0 NOTNULL AND calendar_start_date NOTNULL
        THEN coalesce(sum(y) OVER (PARTITION BY iso_a0, calendar_start_date), 0) END AS country_total_cases,
    CASE WHEN iso_a0 NOTNULL THEN avg(y) OVER (PARTITION BY iso_a0) END AS country_avg_cases,
    CASE WHEN region NOTNULL AND calendar_start_date NOTNULL
        THEN coalesce(sum(y) OVER (PARTITION BY region, calendar_start_date), 0) END AS region_total_cases,
    CASE WHEN region NOTNULL THEN avg(y) OVER (PARTITION BY region) END AS region_avg_cases
FROM {REPORTS}
"""

_COUNTRY_OFFSETS = (7, 14, 21, 30, 60, 90)

COUNTRY_LAG_TREND_SQL = f"""
SELECT row_id, iso_a0,
    {expand_template(f"lag(value, @) OVER (PARTITION BY iso_a0 {_ORDER}) AS cases_lag_@d", _COUNTRY_OFFSETS)},
    {expand_template(f"avg(value) OVER (PARTITION BY iso_a0 {_ORDER} {_ROLLING_FRAME}) AS cases_rolling_mean_@d", _COUNTRY_OFFSETS)},
    cases_rolling_mean_7d AS cases_7d_avg, cases_rolling_mean_30d AS cases_30d_avg,
    cases_7d_avg - cases_30d_avg AS cases_trend
FROM (SELECT *, CASE WHEN iso_a0 NOTNULL THEN y END AS value FROM {REPORTS})
"""

PLACE_HISTORY_SQL = f"""
SELECT * FROM ({PLACE_LAGS_SQL})
JOIN ({PLACE_ROLLING_STATS_SQL}) USING (row_id, location_id)
JOIN ({PLACE_TRENDS_SQL}) USING (row_id, location_id)
JOIN ({SEASONAL_HISTORY_SQL}) USING (row_id, location_id)
JOIN ({PLACE_RUNNING_TOTALS_SQL}) USING (row_id, location_id)
"""

_ALL_FEATURES = f"""(
    SELECT * EXCLUDE (location_id) FROM ({CALENDAR_FEATURES_SQL})
    JOIN ({PLACE_HISTORY_SQL}) USING (row_id) JOIN ({AREA_CONTEXT_SQL}) USING (row_id)
)"""


def _curated_sql(weather_sql: str) -> str:
    return f"""
SELECT row_id, report.iso_a0, report.calendar_start_date, dengue_total, region,
    {expand_template("coalesce(@, 0) AS @", CURATED_FEATURES)}
FROM {REPORTS} AS report JOIN {_ALL_FEATURES} USING (row_id) JOIN ({weather_sql}) USING (row_id)
"""


CURATED_FEATURES_SQL = _curated_sql(SEASONAL_WEATHER_PER_REPORT_SQL)

CURATED_WITH_OBSERVED_WEATHER_SQL = _curated_sql(MONTHLY_WEATHER_PER_REPORT_SQL)

CURATED_CSV_ROUNDTRIP_SQL = f"""
SELECT * REPLACE (nullif(iso_a0, '') AS iso_a0, nullif(region, '') AS region) FROM ({CURATED_FEATURES_SQL})
"""

WIDE_FEATURES_SQL = f"""
SELECT * EXCLUDE (y, received_at)
FROM {REPORTS} JOIN (SELECT coalesce(COLUMNS(*), 0) FROM {_ALL_FEATURES}) USING (row_id)
WHERE y NOTNULL AND calendar_start_date NOTNULL
"""
