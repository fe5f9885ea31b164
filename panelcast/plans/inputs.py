"""Intermediate datasets that are built from a data directory and shared by several jobs."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from panelcast.folders import Location
from panelcast.models.preprocessing import TrainingData, prepare_training_data
from panelcast.models.workbench import ModelRegistry
from panelcast.operators import feature_tables, weather
from panelcast.session import ensure_codegen_method_limit
from panelcast.sources.feature_files import read_feature_table
from panelcast.sources.tables import read_reports, read_table
from panelcast.sources.weather_responses import (
    judge_current,
    judge_history,
    filter_valid_responses,
)
from panelcast.workspace import get_scratch_dir, store

FEATURE_TABLE = "features.parquet"

# In order: seasonal normals, monthly observations where available, and each country's latest reading.
WEATHER_SOURCES = ("normals", "observed", "snapshot")


def load_monthly_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    return weather.monthly_weather(
        read_table(spark, data_dir, "case_reports"),
        filter_valid_responses(
            judge_history(
                weather.filter_mid_month(read_table(spark, data_dir, "weather_history"))
            )
        ),
        read_table(spark, data_dir, "country_coords"),
        read_table(spark, data_dir, "climate_normals"),
    )


def weather_source(
    spark: SparkSession, data_dir: str, source: str
) -> Callable[[DataFrame], DataFrame]:
    """Return a function that enriches reports with weather values and flags from one of the ``WEATHER_SOURCES``."""
    match source:
        case "normals":
            return partial(
                weather.add_seasonal_weather,
                normals=read_table(spark, data_dir, "climate_normals"),
            )
        case "observed":
            return partial(
                weather.add_monthly_weather,
                monthly=load_monthly_weather(spark, data_dir),
            )
        case "snapshot":
            readings_df = filter_valid_responses(
                judge_current(read_table(spark, data_dir, "weather_current"))
            )
            coordinates_df = read_table(spark, data_dir, "country_coords")
            return partial(
                weather.add_snapshot_weather,
                readings=readings_df,
                coordinates=coordinates_df,
            )
    raise ValueError(
        f"The weather source must be one of {', '.join(WEATHER_SOURCES)}, not {source}"
    )


def curated_table_of(
    spark: SparkSession,
    data_dir: str,
    extra_columns: Sequence[str] = (),
    source: str = "normals",
) -> DataFrame:
    ensure_codegen_method_limit(spark)
    return feature_tables.build_curated_table(
        read_reports(spark, data_dir),
        weather_source(spark, data_dir, source),
        extra_columns,
    )


def load_or_build_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the curated Parquet table if the directory has one and no raw reports; otherwise build and store it."""
    ensure_codegen_method_limit(spark)
    data_location = Location(spark, str(data_dir))
    if (data_location / FEATURE_TABLE).exists() and not (
        data_location / "case_reports.parquet"
    ).exists():
        return read_feature_table(data_location / FEATURE_TABLE)
    return store(curated_table_of(spark, data_dir))


def key_features_of(spark: SparkSession, data_dir: str) -> DataFrame:
    return feature_tables.build_key_features(
        read_reports(spark, data_dir), read_table(spark, data_dir, "climate_normals")
    )


def load_training_data(
    spark: SparkSession, data_dir: str, extra_columns: Sequence[str] = ()
) -> TrainingData:
    return prepare_training_data(
        store(curated_table_of(spark, data_dir, extra_columns))
        if extra_columns
        else load_or_build_features(spark, data_dir)
    )


def get_model_cache_dir(spark: SparkSession, output_dir: str | None) -> Location:
    """Return the cache directory for fitted models. Jobs without ``output_dir`` share one cache per application."""
    return (
        Location(spark, str(output_dir)) if output_dir else get_scratch_dir(spark)
    ) / "models"


def build_workbench(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> ModelRegistry:
    return ModelRegistry(
        load_training_data(spark, data_dir), get_model_cache_dir(spark, output_dir)
    )
