"""DuckDB SQL definitions of the weather jobs' outputs."""

from panelcast.plans.common_sql import WEATHER_FLAGS, expand_template


def _json_number_sql(path: str, json_expr: str = "doc") -> str:
    is_number = f"json_type({json_expr}, '{path}') IN ('BIGINT', 'UBIGINT', 'DOUBLE')"
    return f"CASE WHEN {is_number} THEN try_cast(json_extract_string({json_expr}, '{path}') AS DOUBLE) END"


def _json_documents_sql(table: str) -> str:
    return f"(SELECT DISTINCT *, CASE WHEN status = 200 AND json_valid(body) THEN body END AS doc FROM {table})"


def _qualify_latest_sql(partition_keys: str) -> str:
    return f"QUALIFY row_number() OVER (PARTITION BY {partition_keys} ORDER BY fetched_at DESC, response_id DESC) = 1"


RAW_READINGS_SQL = f"""
SELECT response_id, iso_a0, fetched_at, {_json_number_sql("$.main.temp")} AS temperature,
    {expand_template(_json_number_sql("$.main.@") + " AS @", ("temp_min", "temp_max", "humidity", "pressure"))},
    {_json_number_sql("$.wind.speed")} AS wind_speed, coalesce({_json_number_sql("$.rain.1h")}, 0) AS rainfall
FROM {_json_documents_sql("weather_current")}
WHERE (temperature + temp_min + temp_max + humidity + pressure) NOTNULL
"""

CURRENT_READINGS_SQL = f"SELECT * REPLACE (coalesce(wind_speed, 0) AS wind_speed) FROM ({RAW_READINGS_SQL})"

LATEST_RAW_READINGS_SQL = (
    f"SELECT * FROM ({RAW_READINGS_SQL}) {_qualify_latest_sql('iso_a0')}"
)

LATEST_READINGS_SQL = (
    f"SELECT * FROM ({CURRENT_READINGS_SQL}) {_qualify_latest_sql('iso_a0')}"
)

_DAY_JSON_PATH = "$.forecast.forecastday[0]"

DAILY_OBSERVATIONS_SQL = f"""
WITH days AS (
    SELECT *, list_transform(json_extract(doc, '{_DAY_JSON_PATH}.hour[*]'), lambda h: {_json_number_sql("$.humidity", "h")}) AS hourly
    FROM {_json_documents_sql("weather_history")} WHERE json_type(doc, '{_DAY_JSON_PATH}.hour') = 'ARRAY'
)
SELECT response_id, iso_a0, request_date, fetched_at,
    {_json_number_sql(_DAY_JSON_PATH + ".day.avgtemp_c")} AS temperature,
    {_json_number_sql(_DAY_JSON_PATH + ".day.mintemp_c")} AS temp_min,
    {_json_number_sql(_DAY_JSON_PATH + ".day.maxtemp_c")} AS temp_max,
    list_avg(hourly) AS humidity,
    {_json_number_sql(_DAY_JSON_PATH + ".day.totalprecip_mm")} AS rainfall,
    {_json_number_sql(_DAY_JSON_PATH + ".day.maxwind_kph")} / 3.6 AS wind_speed
FROM days
WHERE list_count(hourly) = len(hourly) AND (temperature + temp_min + temp_max + rainfall + wind_speed) NOTNULL
"""

_STATION_LISTS = f"""(
    SELECT *, json_extract(doc, '$[*]') AS entries FROM {_json_documents_sql("station_responses")}
    WHERE json_type(doc) = 'ARRAY' AND len(list_filter(entries, lambda entry: json_type(entry) <> 'OBJECT')) = 0
)"""

STATION_DAYS_SQL = rf"""
WITH entries AS (
    SELECT * EXCLUDE (body, doc, entries), generate_subscripts(entries, 1) AS place, unnest(entries) AS entry
    FROM {_STATION_LISTS}
),
days AS (
    SELECT *, try_cast(regexp_extract(entry ->> 'DATE', '^\d{{4}}-\d\d-\d\d$') AS DATE) AS obs_date,
        {expand_template("try_cast(trim(entry ->> upper('@')) AS DOUBLE) AS raw_@", ("temp", "prcp", "dewp"))}
    FROM entries WHERE (entry ->> 'STATION') = station_id
)
SELECT station_id, obs_date, {expand_template("CASE WHEN isfinite(raw_@) THEN raw_@ END AS @", ("temp", "prcp", "dewp"))},
    response_id
FROM days WHERE obs_date BETWEEN start_date AND end_date
QUALIFY row_number() OVER (PARTITION BY station_id, obs_date ORDER BY fetched_at DESC, response_id DESC, place DESC) = 1
"""


def _failed_responses_sql(table: str, valid_responses_sql: str) -> str:
    return f"""
SELECT '{table}' AS service, response_id, status,
    CASE WHEN status IS DISTINCT FROM 200 THEN 'failed_call' WHEN doc ISNULL THEN 'broken_json'
        ELSE 'missing_values' END AS reason
FROM {_json_documents_sql(table)} ANTI JOIN ({valid_responses_sql}) USING (response_id)
"""


FAILED_RESPONSES_SQL = f"""
{_failed_responses_sql("weather_current", CURRENT_READINGS_SQL)}
UNION ALL {_failed_responses_sql("weather_history", DAILY_OBSERVATIONS_SQL)}
UNION ALL {_failed_responses_sql("station_responses", _STATION_LISTS)}
"""

_COUNTRY_MONTHS = """(
    SELECT iso_a0, year(calendar_start_date)::INT AS year, month(calendar_start_date)::INT AS month,
        make_date(year, month, 15) AS request_date, count(*) AS n_reports
    FROM case_reports WHERE iso_a0 NOTNULL AND calendar_start_date NOTNULL GROUP BY ALL
)"""

FETCH_PLAN_SQL = f"""
SELECT iso_a0, year, month, n_reports, request_date::VARCHAR AS request_day, lat, lon,
    lat NOTNULL AND status ISNULL AS needs_fetch
FROM {_COUNTRY_MONTHS}
LEFT JOIN country_coords USING (iso_a0)
LEFT JOIN (SELECT DISTINCT iso_a0, request_date, status FROM weather_history WHERE status = 200)
    USING (iso_a0, request_date)
"""

MONTHLY_WEATHER_SQL = f"""
WITH observed AS MATERIALIZED (
    SELECT * FROM ({DAILY_OBSERVATIONS_SQL}) SEMI JOIN country_coords USING (iso_a0) {_qualify_latest_sql("iso_a0, request_date")}
)
SELECT iso_a0, year, month, temperature, temp_min, temp_max, humidity, 1013.25::DOUBLE AS pressure, wind_speed,
    rainfall, 'WeatherAPI.com' AS weather_source
FROM {_COUNTRY_MONTHS} JOIN observed USING (iso_a0, request_date)
UNION ALL
SELECT iso_a0, year, month, coalesce(temperature, 27), coalesce(temperature, 27), coalesce(temperature, 27),
    70, 1013.25, 5, coalesce(precipitation, 100), 'Seasonal Climate Pattern'
FROM {_COUNTRY_MONTHS} ANTI JOIN observed USING (iso_a0, request_date) LEFT JOIN climate_normals ON month_no = month
"""

SOURCE_COVERAGE_SQL = f"""
SELECT iso_a0, count(*) AS n_months, count(*) FILTER (is_observed) AS n_observed_months,
    sum(n_reports)::BIGINT AS n_reports, sum(n_reports * is_observed::INT)::BIGINT AS n_observed_reports,
    100 * n_observed_reports / sum(n_reports) AS observed_pct
FROM (SELECT *, weather_source = 'WeatherAPI.com' AS is_observed FROM ({MONTHLY_WEATHER_SQL}))
JOIN {_COUNTRY_MONTHS} USING (iso_a0, year, month) GROUP BY iso_a0
"""

MONTHLY_WEATHER_PER_REPORT_SQL = f"""
WITH joined AS (
    SELECT row_id, report.iso_a0, calendar_start_date, monthly.* EXCLUDE (iso_a0, year, month)
    FROM case_reports AS report LEFT JOIN ({MONTHLY_WEATHER_SQL}) AS monthly
        ON monthly.iso_a0 = report.iso_a0 AND year = year(calendar_start_date) AND month = month(calendar_start_date)
),
filled AS (
    SELECT * REPLACE (
        {expand_template("coalesce(@, avg(@) OVER (PARTITION BY iso_a0)) AS @", ("temperature", "humidity", "rainfall"))}
    ) FROM joined
)
SELECT *, {WEATHER_FLAGS} FROM filled
"""

SEASONAL_WEATHER_PER_REPORT_SQL = f"""
WITH months AS (
    SELECT month_no, {expand_template("coalesce(normal.temperature, 27) AS @", ("temperature", "temp_min", "temp_max"))},
        70::DOUBLE AS humidity, 1013.25::DOUBLE AS pressure, 5::DOUBLE AS wind_speed,
        coalesce(precipitation, 100) AS rainfall
    FROM range(1, 13) AS numbers(month_no) LEFT JOIN climate_normals AS normal USING (month_no)
)
SELECT row_id, months.* EXCLUDE (month_no), {WEATHER_FLAGS}
FROM case_reports LEFT JOIN months ON month_no = CASE WHEN iso_a0 NOTNULL THEN month(calendar_start_date) END
"""

SNAPSHOT_WEATHER_PER_REPORT_SQL = f"""
WITH joined AS (
    SELECT row_id, iso_a0,
        CASE WHEN iso_a0 NOTNULL THEN coalesce(temperature, 25) END AS temperature, temp_min, temp_max,
        CASE WHEN iso_a0 NOTNULL THEN coalesce(humidity, 70) END AS humidity, pressure, wind_speed,
        CASE WHEN iso_a0 NOTNULL THEN coalesce(rainfall, 0) END AS rainfall
    FROM case_reports
    LEFT JOIN (SELECT * FROM ({LATEST_READINGS_SQL}) SEMI JOIN country_coords USING (iso_a0)) USING (iso_a0)
)
SELECT *, {WEATHER_FLAGS} FROM joined
"""
