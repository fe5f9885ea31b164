"""DuckDB reference queries for the profiling jobs."""

from panelcast.plans.common_sql import REPORTS, SPLIT, expand_template, histogram_sql
from panelcast.plans.features_sql import CURATED_CSV_ROUNDTRIP_SQL, CURATED_FEATURES_SQL
from panelcast.plans.profiling import KEY_FEATURES
from panelcast.sources.feature_files import CURATED_SCHEMA
from panelcast.sources.tables import SOURCE_COLUMNS

_COVERAGE_AGGREGATES = "count(*) AS n_reports, min(calendar_start_date) AS first_date, max(calendar_start_date) AS last_date"
_CASE_AGGREGATES = (
    "coalesce(sum(y), 0) AS total_cases, avg(y) AS mean_cases, max(y) AS max_cases"
)

DATA_AVAILABILITY_SQL = f"""
SELECT {_COVERAGE_AGGREGATES}, count(DISTINCT location_id) AS n_places, count(DISTINCT iso_a0) AS n_countries,
    count(DISTINCT region) AS n_regions, {_CASE_AGGREGATES}, avg(calendar_end_date - calendar_start_date) AS mean_period_days
FROM {REPORTS}
"""

COUNTRY_CASE_SUMMARY_SQL = f"""
SELECT iso_a0, {_COVERAGE_AGGREGATES}, {_CASE_AGGREGATES}, (row_number() OVER (ORDER BY count(*) DESC, iso_a0))::INT AS report_rank
FROM {REPORTS} WHERE iso_a0 NOTNULL GROUP BY iso_a0
"""

PERIOD_LENGTHS_SQL = """
WITH periods AS (SELECT (calendar_end_date - calendar_start_date)::INT AS period_days FROM case_reports)
SELECT period_days, count(*) AS n_reports, (row_number() OVER (ORDER BY count(*) DESC, period_days))::INT AS position,
    (SELECT avg(period_days) FROM periods) AS mean_period_days
FROM periods WHERE period_days NOTNULL GROUP BY period_days QUALIFY position <= 10
"""

MISSING_VALUES_SQL = "\nUNION ALL ".join(
    f"SELECT '{name}' AS column_name, '{dtype}' AS data_type, "
    f"count(*) FILTER ({name} ISNULL OR {f'isnan({name})' if dtype == 'double' else 'false'}) AS n_missing, "
    "count(*) - n_missing AS n_present FROM case_reports"
    for name, dtype in SOURCE_COLUMNS.items()
)

_SUMMARY_STATS_TEMPLATE = """
SELECT '@' AS feature, count(@) AS n, avg(@) AS mean, stddev_samp(@) AS std, min(@) AS min_value,
    quantile_cont(@, 0.25) AS q1, quantile_cont(@, 0.5) AS median, quantile_cont(@, 0.75) AS q3, max(@) AS max_value,
    CASE WHEN count(@) < 3 THEN NULL WHEN min(@) = max(@) THEN 0 ELSE skewness(@) END AS skewness
FROM curated
"""

KEY_FEATURE_STATISTICS_SQL = f"""
WITH curated AS MATERIALIZED ({CURATED_FEATURES_SQL}) {expand_template(_SUMMARY_STATS_TEMPLATE, KEY_FEATURES, "UNION ALL")}
"""

TARGET_HISTOGRAMS_SQL = histogram_sql(
    f"""
    SELECT 'cases' AS measure, y AS v FROM {REPORTS} WHERE y NOTNULL
    UNION ALL SELECT 'log_cases', ln(1 + y) FROM {REPORTS} WHERE y > -1
    UNION ALL SELECT 'abs_z', abs(y - avg(y) OVER ()) / stddev_pop(y) OVER () FROM {REPORTS}
        WHERE y NOTNULL QUALIFY min(y) OVER () < max(y) OVER ()
    """,
    "measure",
)

TARGET_BOXPLOT_SQL = f"""
WITH placed AS (
    SELECT y, quantile_cont(y, 0.25) OVER () AS a, median(y) OVER () AS b, quantile_cont(y, 0.75) OVER () AS c,
        a - 1.5 * (c - a) AS low, c + 1.5 * (c - a) AS high
    FROM {REPORTS} WHERE y NOTNULL
)
SELECT count(*) AS n, min(a) AS q1, min(b) AS median, min(c) AS q3,
    least(min(y) FILTER (y >= low), q1) AS whisker_low, greatest(max(y) FILTER (y <= high), q3) AS whisker_high,
    count(*) FILTER (y < low) AS n_below, count(*) FILTER (y > high) AS n_above
FROM placed
"""

CASE_SERIES_SQL = f"""
SELECT ds, y, ord, {SPLIT} AS split FROM (
    SELECT calendar_start_date AS ds, coalesce(sum(y), 0) AS y,
        row_number() OVER (ORDER BY calendar_start_date) - 1 AS ord, count(*) OVER () AS n
    FROM {REPORTS} WHERE calendar_start_date NOTNULL GROUP BY calendar_start_date
)
"""

_TIME_GRAIN_TEMPLATE = f"""
SELECT '@' AS grain, @(calendar_start_date)::INT AS period, count(y) AS n_values,
    coalesce(sum(y), 0) AS total_cases, avg(y) AS mean_cases
FROM {REPORTS} WHERE calendar_start_date NOTNULL GROUP BY ALL
"""

YEARLY_AND_MONTHLY_CASES_SQL = expand_template(
    _TIME_GRAIN_TEMPLATE, ("year", "month"), "UNION ALL"
)

TOP_AREAS_BY_CASES_SQL = f"""
SELECT area_level, area, coalesce(sum(y), 0) AS total_cases,
    (row_number() OVER (PARTITION BY area_level ORDER BY total_cases DESC, area))::INT AS position
FROM (
    SELECT 'region' AS area_level, region AS area, y FROM {REPORTS}
    UNION ALL SELECT 'country', iso_a0, y FROM {REPORTS}
)
WHERE area NOTNULL GROUP BY area_level, area QUALIFY area_level = 'region' OR position <= 10
"""

COLUMN_OVERVIEW_SQL = f"WITH curated AS MATERIALIZED ({CURATED_CSV_ROUNDTRIP_SQL})" + "UNION ALL".join(
    f"""
SELECT '{name}' AS column_name, '{dtype}' AS data_type, count(*) AS n_rows, count(*) - count(cell) AS n_missing,
    count(*) FILTER (isinf(v)) AS n_infinite, min(v) FILTER (isfinite(v)) AS min_value,
    avg(v) FILTER (isfinite(v)) AS mean, max(v) FILTER (isfinite(v)) AS max_value
FROM (SELECT {name} AS cell, {name if dtype in ("int", "double") else "NULL"}::DOUBLE AS v FROM curated)
""" for name, dtype in CURATED_SCHEMA.items()
)

COUNTRY_YEAR_SLICES_SQL = f"""
WITH reports AS (SELECT *, 'country:' || iso_a0 AS country, year(calendar_start_date)::VARCHAR AS year FROM {REPORTS}),
areas AS (SELECT 'all' AS area UNION SELECT country FROM reports WHERE country NOTNULL),
periods AS (SELECT 'all' AS period UNION SELECT year FROM reports WHERE year NOTNULL),
members AS (SELECT *, unnest(['all', year]) AS period FROM (SELECT *, unnest(['all', country]) AS area FROM reports))
SELECT area, period, count(row_id) AS n_reports, count(DISTINCT location_id) AS n_places,
    min(calendar_start_date) AS first_date, max(calendar_start_date) AS last_date, {_CASE_AGGREGATES}
FROM (SELECT * FROM areas, periods) LEFT JOIN members USING (area, period) GROUP BY ALL
"""
