"""Parse stored responses from three weather APIs into typed rows.

Each ``judge_*`` function returns both valid and invalid responses, recording validation failures in ``reason``.
Bodies are parsed once, in the JVM. Batch inputs are deduplicated by ``response_id``. Streams are not, because
tracking every ID would cause unbounded state growth.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame

from panelcast.columns import COUNTRY
from panelcast.functions.literals import double
from panelcast.functions.parsing import (
    extract_json_document,
    parse_json_envelope,
    extract_json_field,
    parse_json_number,
    parse_as,
)
from panelcast.operators.frames import (
    add_columns,
    alias_exprs,
    get_latest_records,
    ensure_parallelism,
)

FAILED_CALL = "failed_call"
BROKEN_JSON = "broken_json"
MISSING_VALUES = "missing_values"
REASONS = (FAILED_CALL, BROKEN_JSON, MISSING_VALUES)

KPH_PER_METRE_PER_SECOND = 3.6

# Output column names mapped to their source JSON fields.
CURRENT_FIELDS = {
    "temperature": "temp",
    "temp_min": "temp_min",
    "temp_max": "temp_max",
    "humidity": "humidity",
    "pressure": "pressure",
}
HISTORY_FIELDS = {
    "temperature": "avgtemp_c",
    "temp_min": "mintemp_c",
    "temp_max": "maxtemp_c",
    "rainfall": "totalprecip_mm",
    "wind_kph": "maxwind_kph",
}
STATION_FIELDS = {"temp": "TEMP", "prcp": "PRCP", "dewp": "DEWP"}


def filter_valid_responses(validated_df: DataFrame) -> DataFrame:
    return validated_df.filter("reason IS NULL").drop("reason", "status")


def filter_failed_responses(validated_df: DataFrame) -> DataFrame:
    return validated_df.filter("reason IS NOT NULL").select(
        "response_id", "status", "reason"
    )


def judge_current(responses: DataFrame, missing_wind: float | None = 0.0) -> DataFrame:
    """Parse and validate one reading per response. The five ``main`` fields are required; rainfall defaults to 0."""
    value_exprs = {
        **{
            name: _extract_number(f".main.{field}")
            for name, field in CURRENT_FIELDS.items()
        },
        "wind_speed": f"coalesce({_extract_number('.wind.speed')}, {double(missing_wind)})",
        "rainfall": f"coalesce({_extract_number('.rain.1h')}, 0)",
    }
    readings = add_columns(_parse_documents(responses), value_exprs)
    return _validate_responses(
        readings, _all_not_null(CURRENT_FIELDS), (COUNTRY, "fetched_at", *value_exprs)
    )


def judge_history(responses: DataFrame) -> DataFrame:
    """Parse and validate the first day of each response. Humidity is the mean of that day's hourly values."""
    first_day_path = ".forecast.forecastday[0]"
    hours = extract_json_field(
        "document", f"{first_day_path}.hour", "array<struct<humidity: variant>>"
    )
    value_exprs = {
        **{
            name: _extract_number(f"{first_day_path}.day.{field}")
            for name, field in HISTORY_FIELDS.items()
        },
        "humidities": f"transform({hours}, hour -> {parse_json_number('hour.humidity')})",
    }
    daily_df = add_columns(_parse_documents(responses), value_exprs)
    daily_df = add_columns(
        daily_df,
        {"humidity_sum": "aggregate(humidities, 0D, (total, value) -> total + value)"},
    )
    columns = (
        COUNTRY,
        "request_date",
        "fetched_at",
        "temperature",
        "temp_min",
        "temp_max",
        "try_divide(humidity_sum, size(humidities)) AS humidity",
        "rainfall",
        f"wind_kph / {double(KPH_PER_METRE_PER_SECOND)} AS wind_speed",
    )
    return _validate_responses(
        daily_df, _all_not_null([*HISTORY_FIELDS, "humidity_sum"]), columns
    )


def judge_stations(responses: DataFrame) -> DataFrame:
    """Parse and validate one row per response, with ``days`` filtered to the requested station and date range."""
    fields = ", ".join(
        f"{field}: string" for field in ("STATION", "DATE", *STATION_FIELDS.values())
    )
    parsed_df = add_columns(
        _parse_documents(responses),
        {"listed": extract_json_field("document", "", f"array<struct<{fields}>>")},
    )
    day_exprs = {
        "obs_date": parse_as("day.DATE", "date"),
        **{
            name: parse_as(f"trim(day.{field})", "double")
            for name, field in STATION_FIELDS.items()
        },
    }
    station_days = f"transform(filter(listed, day -> day.STATION = station_id), day -> struct({', '.join(alias_exprs(day_exprs))}))"
    days = f"filter({station_days}, day -> day.obs_date >= start_date AND day.obs_date <= end_date) AS days"
    return _validate_responses(
        parsed_df,
        "forall(listed, day -> day IS NOT NULL)",
        ("station_id", "fetched_at", days),
    )


def explode_station_days(responses: DataFrame) -> DataFrame:
    """Explode valid responses to one row per station and date, taking all values from the latest response's last entry."""
    entries = responses.selectExpr(
        "station_id", "fetched_at", "response_id", "posexplode(days) AS (entry, day)"
    )
    entries = entries.selectExpr("* EXCEPT (day)", "day.*")
    latest_df = get_latest_records(
        entries, ("station_id", "obs_date"), ("fetched_at", "response_id", "entry")
    )
    return latest_df.select("station_id", "obs_date", *STATION_FIELDS, "response_id")


def _parse_documents(responses: DataFrame) -> DataFrame:
    parsed_df = add_columns(
        ensure_parallelism(responses),
        {"envelope": f"if(status = 200, {parse_json_envelope('body')}, NULL)"},
    )
    return add_columns(
        parsed_df, {"document": extract_json_document("envelope", "body")}
    )


def _extract_number(path: str) -> str:
    return parse_json_number(extract_json_field("document", path))


def _all_not_null(columns: Iterable[str]) -> str:
    return " AND ".join(f"{name} IS NOT NULL" for name in columns)


def _validate_responses(
    parsed_df: DataFrame, is_complete: str, columns: Iterable[str]
) -> DataFrame:
    reason = (
        f"CASE WHEN status IS DISTINCT FROM 200 THEN '{FAILED_CALL}' WHEN document IS NULL THEN '{BROKEN_JSON}' "
        f"WHEN ({is_complete}) IS NOT TRUE THEN '{MISSING_VALUES}' END AS reason"
    )
    validated_df = parsed_df.selectExpr("response_id", *columns, "status", reason)
    # Deduplication also blocks predicate pushdown, which would repeat the JSON parsing for downstream filters.
    return (
        validated_df
        if validated_df.isStreaming
        else validated_df.dropDuplicates(["response_id"])
    )
