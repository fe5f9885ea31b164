"""DuckDB reference queries for the request jobs. The queries join every request to its country's reports."""

from panelcast.plans.common_sql import REPORTS, TEMPERATURE_FLAGS, expand_template
from panelcast.plans.weather_sql import LATEST_RAW_READINGS_SQL

_REQUESTS = """(
    SELECT *, month(predict_at)::INT AS month, dayofyear(predict_at)::INT AS day_of_year,
        quarter(predict_at)::INT AS quarter
    FROM forecast_requests WHERE predict_at NOTNULL
)"""

_EARLIER_REPORTS = f"""(
    SELECT request_id, predict_at, calendar_start_date::TIMESTAMP AS time, row_id, y
    FROM {_REQUESTS} AS request LEFT JOIN {REPORTS} AS report
        ON report.iso_a0 = request.iso_a0 AND calendar_start_date::TIMESTAMP < predict_at
)"""

_MONTH_MEANS = f"""(
    SELECT iso_a0, month(calendar_start_date)::INT AS month, avg(y) AS month_mean, count(*) AS month_reports
    FROM {REPORTS} GROUP BY ALL
)"""

_WINDOW_DAYS = (7, 14, 21, 30, 60, 90)

TRAILING_SUMS_SQL = f"""
SELECT request_id,
    {expand_template("coalesce(sum(y) FILTER (time >= predict_at - INTERVAL @ DAY), 0) AS cases_last_@d", _WINDOW_DAYS)},
    (2 * cases_last_7d - cases_last_14d) / greatest(cases_last_14d - cases_last_7d, 1) AS case_trend
FROM {_EARLIER_REPORTS} GROUP BY request_id
"""

RECENT_MEANS_SQL = f"""
SELECT request_id,
    {expand_template("CASE WHEN count(row_id) = 0 THEN 0 ELSE avg(y) FILTER (back <= @) END AS cases_@d_rolling_mean", (7, 30))}
FROM (
    SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY time DESC, row_id DESC) AS back
    FROM {_EARLIER_REPORTS} QUALIFY back <= 30
)
GROUP BY request_id
"""

SHORT_REQUEST_FEATURES_SQL = f"""
SELECT request_id, iso_a0, predict_at, cases_last_7d, cases_last_30d, cases_last_90d, month, day_of_year, quarter,
    month_mean AS historical_monthly_avg,
    CASE WHEN week_before > 0 THEN (cases_last_7d - week_before) / week_before ELSE 0 END AS recent_trend
FROM {_REQUESTS}
JOIN (SELECT *, cases_last_14d - cases_last_7d AS week_before FROM ({TRAILING_SUMS_SQL})) USING (request_id)
LEFT JOIN {_MONTH_MEANS} USING (iso_a0, month)
WHERE iso_a0 IN (SELECT iso_a0 FROM case_reports WHERE calendar_start_date NOTNULL)
"""

FULL_REQUEST_FEATURES_SQL = f"""
WITH regions AS (
    SELECT iso_a0, region FROM case_reports
    QUALIFY row_number() OVER (PARTITION BY iso_a0 ORDER BY calendar_start_date NULLS LAST, row_id) = 1
)
SELECT request_id, iso_a0 AS location_code, {expand_template("cases_last_@d", _WINDOW_DAYS)},
    cases_7d_rolling_mean, cases_30d_rolling_mean, case_trend, month, day_of_year, quarter,
    (month BETWEEN 6 AND 10)::INT AS is_rainy_season,
    CASE WHEN month_reports ISNULL THEN 0 ELSE month_mean END AS historical_monthly_avg,
    temperature, temp_min, temp_max, humidity, rainfall, wind_speed, temp_optimal, temp_too_cold, temp_too_hot, region
FROM {_REQUESTS}
JOIN ({TRAILING_SUMS_SQL}) USING (request_id)
JOIN ({RECENT_MEANS_SQL}) USING (request_id)
LEFT JOIN {_MONTH_MEANS} USING (iso_a0, month)
LEFT JOIN (SELECT *, {TEMPERATURE_FLAGS} FROM ({LATEST_RAW_READINGS_SQL})) USING (iso_a0)
LEFT JOIN regions USING (iso_a0)
"""

LATEST_COUNTRY_REPORTS_SQL = f"""
SELECT row_id, iso_a0, calendar_start_date, dengue_total FROM {REPORTS}
WHERE iso_a0 NOTNULL QUALIFY calendar_start_date = max(calendar_start_date) OVER (PARTITION BY iso_a0)
"""
