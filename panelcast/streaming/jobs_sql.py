"""DuckDB reference queries for the output of the streaming jobs once all input has been processed."""

from panelcast.plans.common_sql import REPORTS, WEATHER_FLAGS, expand_template
from panelcast.plans.features_sql import CALENDAR_FEATURES_SQL
from panelcast.plans.ingest_sql import VALIDATED_LINES_SQL
from panelcast.plans.weather_sql import (
    LATEST_READINGS_SQL,
    SEASONAL_WEATHER_PER_REPORT_SQL,
)

FILE_AUDIT_SQL = f"""
SELECT file_id, file_name, count(line_no) FILTER (reason ISNULL) AS n_accepted,
    {expand_template("count(*) FILTER (reason = '@') AS n_@", ("bad_shape", "bad_date", "bad_number"))},
    coalesce(sum(dengue_total) FILTER (reason ISNULL), 0) AS total_cases
FROM case_files LEFT JOIN ({VALIDATED_LINES_SQL}) USING (file_id) GROUP BY ALL
"""

ENRICHED_REPORTS_SQL = f"""
SELECT row_id, location_id, month, is_rainy_season, period_length, cases_per_day, lat, lon,
    temperature, rainfall, temp_optimal, temp_too_cold, temp_too_hot
FROM {REPORTS}
JOIN ({CALENDAR_FEATURES_SQL}) USING (row_id)
JOIN ({SEASONAL_WEATHER_PER_REPORT_SQL}) USING (row_id)
LEFT JOIN country_coords USING (iso_a0)
"""

COUNTRY_DATE_TOTALS_SQL = f"""
SELECT iso_a0, calendar_start_date, count(*) AS n_reports, coalesce(sum(y), 0) AS total_cases,
    max(received_at) AS last_received_at
FROM {REPORTS} WHERE iso_a0 NOTNULL AND calendar_start_date NOTNULL GROUP BY ALL
"""

LOCATION_STATE_SQL = f"""
SELECT location_id, count(*) AS n_reports, coalesce(sum(y), 0) AS total_cases,
    max(calendar_start_date) AS last_date, max(y) FILTER (back = 1) AS last_cases,
    {expand_template("avg(y) FILTER (back <= @) AS mean_last_@", (7, 30))}, mean_last_7 - mean_last_30 AS trend
FROM (
    SELECT *, row_number() OVER (PARTITION BY location_id ORDER BY calendar_start_date DESC, row_id DESC) AS back
    FROM {REPORTS} WHERE calendar_start_date NOTNULL
)
GROUP BY location_id
"""

LATEST_WEATHER_SQL = (
    f"SELECT iso_a0, * EXCLUDE (iso_a0), {WEATHER_FLAGS} FROM ({LATEST_READINGS_SQL})"
)
