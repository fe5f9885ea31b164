"""Jobs that parse stored weather API responses and enrich reports with weather data."""

import logging

from pyspark.sql import DataFrame, SparkSession

from panelcast.columns import COUNTRY, ROW_ID, START_DATE, WEATHER_FLAGS, WEATHER_VALUES
from panelcast.folders import Location
from panelcast.functions.literals import text
from panelcast.operators import weather
from panelcast.operators.frames import (
    add_columns,
    aggregate,
    ensure_parallelism,
    union_by_name,
)
from panelcast.plans.inputs import load_monthly_weather, weather_source
from panelcast.sources import weather_responses as responses
from panelcast.sources.feature_files import write_csv
from panelcast.sources.outcomes import ACCEPTED, read_outcome, write_by_outcome
from panelcast.sources.tables import read_table
from panelcast.workspace import observe, resolve_output_dir

log = logging.getLogger(__name__)


def parse_current_weather(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse stored current-weather responses into typed readings, and quarantine invalid responses."""
    validated_df = responses.judge_current(
        read_table(spark, data_dir, "weather_current")
    )
    return _write_and_read_accepted(
        validated_df,
        resolve_output_dir(spark, output_dir, "weather") / "current_readings",
    )


def parse_weather_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse stored daily-history responses into one observation each, and quarantine invalid responses."""
    validated_df = responses.judge_history(
        read_table(spark, data_dir, "weather_history")
    )
    return _write_and_read_accepted(
        validated_df,
        resolve_output_dir(spark, output_dir, "weather") / "daily_observations",
    )


def parse_station_days(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Explode stored station responses into one row per station and day, and quarantine invalid responses."""
    validated_df = responses.judge_stations(
        read_table(spark, data_dir, "station_responses")
    )
    return responses.explode_station_days(
        _write_and_read_accepted(
            validated_df,
            resolve_output_dir(spark, output_dir, "weather") / "station_responses",
        )
    )


def failed_weather_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the failed responses from all three services with the failure reason, so the requests can be retried."""
    validators = {
        "weather_current": responses.judge_current,
        "weather_history": responses.judge_history,
        "station_responses": responses.judge_stations,
    }
    return union_by_name(
        responses.filter_failed_responses(
            validate(read_table(spark, data_dir, table))
        ).selectExpr(f"{text(table)} AS service", "*")
        for table, validate in validators.items()
    )


def weather_fetch_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the country-months that need weather, the location and date to request, and whether a fetch is pending."""
    tables = ("case_reports", "country_coords", "weather_history")
    return weather.build_fetch_plan(
        *(read_table(spark, data_dir, table) for table in tables)
    )


def resolve_monthly_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the mid-month weather observation for each country and month, falling back to the seasonal normal."""
    return (
        load_monthly_weather(spark, data_dir)
        .filter("month IS NOT NULL")
        .drop("n_reports")
    )


def weather_source_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the months and reports per country, and how many have observed weather rather than seasonal normals."""
    is_observed = f"weather_source = {text(weather.OBSERVED_SOURCE)}"
    agg_exprs = {
        "n_months": "count(*)",
        "n_observed_months": f"count_if({is_observed})",
        "n_reports": "sum(n_reports)",
        "n_observed_reports": f"sum(if({is_observed}, n_reports, 0))",
    }
    coverage_df = aggregate(
        load_monthly_weather(spark, data_dir).filter("month IS NOT NULL"),
        (COUNTRY,),
        agg_exprs,
    )
    return add_columns(
        coverage_df, {"observed_pct": "100D * n_observed_reports / n_reports"}
    )


def enrich_weather(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Add monthly weather and breeding-condition flags to every report.

    Writes the enriched reports to ``reports_with_weather.csv`` and the row count per weather source to
    ``weather_sources.json``.
    """
    output_location = resolve_output_dir(spark, output_dir, "enriched")
    reports_df = ensure_parallelism(read_table(spark, data_dir, "case_reports"))
    enriched_df = weather.add_monthly_weather(
        reports_df, load_monthly_weather(spark, data_dir)
    )
    sources = {
        "observed": weather.OBSERVED_SOURCE,
        "seasonal": weather.SEASONAL_SOURCE,
        "without": "none",
    }
    count_exprs = {
        name: f"count_if(coalesce(weather_source, 'none') = {text(source)})"
        for name, source in sources.items()
    }
    instrumented_df, observation = observe(enriched_df, **count_exprs)
    write_csv(instrumented_df, output_location / "reports_with_weather.csv")
    counts = {sources[name]: count for name, count in observation.get.items()}
    log.info("Reports per weather source: %s", counts)
    (output_location / "weather_sources.json").write_json(counts)
    return enriched_df.select(
        ROW_ID, COUNTRY, START_DATE, *WEATHER_VALUES, "weather_source", *WEATHER_FLAGS
    )


def enrich_snapshot_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich reports with their country's latest current-weather reading, as a fallback when there is no history."""
    reports_df = read_table(spark, data_dir, "case_reports").select(ROW_ID, COUNTRY)
    return weather_source(spark, data_dir, "snapshot")(reports_df)


def _write_and_read_accepted(validated_df: DataFrame, folder: Location) -> DataFrame:
    write_by_outcome(validated_df, folder, responses.REASONS)
    return responses.filter_valid_responses(
        read_outcome(folder.spark, [folder], ACCEPTED, validated_df.schema)
    )
