"""Jobs that compute point-in-time features and forecasts for a table of (country, timestamp) requests."""

from pyspark.sql import DataFrame, SparkSession

from panelcast.columns import COUNTRY, ROW_ID, START_DATE, TARGET
from panelcast.models.outlook import forecast_next_week
from panelcast.operators import point_in_time as pit
from panelcast.sources.outcomes import ACCEPTED, read_outcome, write_by_outcome
from panelcast.sources.tables import read_reports, read_table
from panelcast.sources.weather_responses import judge_current, filter_valid_responses
from panelcast.workspace import resolve_output_dir


def request_trailing_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the country's cases over six trailing calendar-day windows and compute the week-over-week trend."""
    requests_df = pit.prepare_requests(read_table(spark, data_dir, "forecast_requests"))
    results_df = pit.add_trailing_sums(
        pit.distinct_queries(requests_df), read_reports(spark, data_dir)
    )
    return pit.join_query_results(requests_df, results_df).select(
        "request_id", *map(pit.sum_name, pit.WINDOW_DAYS), "case_trend"
    )


def request_recent_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average the country's last 7 and 30 reports before each request."""
    requests_df = pit.prepare_requests(read_table(spark, data_dir, "forecast_requests"))
    results_df = pit.add_recent_means(
        pit.distinct_queries(requests_df), read_reports(spark, data_dir)
    )
    return pit.join_query_results(requests_df, results_df).select(
        "request_id", *map(pit.mean_name, pit.RECENT_ROWS)
    )


def request_features_short(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the short feature set for each request and quarantine requests with no timestamp or no matching data."""
    output_location = (
        resolve_output_dir(spark, output_dir, "requests") / "short_features"
    )
    validated_df = pit.build_short_features(
        read_table(spark, data_dir, "forecast_requests"), read_reports(spark, data_dir)
    )
    write_by_outcome(validated_df, output_location, (pit.NO_TIME, pit.NO_DATA))
    return read_outcome(spark, [output_location], ACCEPTED, validated_df.schema).drop(
        "reason"
    )


def request_features_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the full feature set for each request: history, trend, season, weather and region."""
    readings_df = filter_valid_responses(
        judge_current(read_table(spark, data_dir, "weather_current"), missing_wind=None)
    )
    return pit.build_full_features(
        read_table(spark, data_dir, "forecast_requests"),
        read_reports(spark, data_dir),
        readings_df,
    )


def next_week_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast a country's cases for the seven days after each request, using the history before the request."""
    return forecast_next_week(
        read_table(spark, data_dir, "forecast_requests"), read_reports(spark, data_dir)
    )


def latest_country_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each country's most recent reports."""
    return pit.latest_reports(
        read_reports(spark, data_dir).select(ROW_ID, COUNTRY, START_DATE, TARGET)
    )
