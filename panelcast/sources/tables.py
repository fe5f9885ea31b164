"""Declared schemas of the input tables, and their batch and stream readers."""

from pyspark.sql import DataFrame, SparkSession

from panelcast.columns import LOCATION_ID, TARGET
from panelcast.functions.numeric import finite
from panelcast.functions.places import build_location_key
from panelcast.operators.frames import require_columns, with_columns

# Columns provided by upstream reporting sources.
SOURCE_COLUMNS = {
    "adm_0_name": "string",
    "adm_1_name": "string",
    "adm_2_name": "string",
    "full_name": "string",
    "iso_a0": "string",
    "fao_gaul_code": "bigint",
    "rne_iso_code": "string",
    "calendar_start_date": "date",
    "calendar_end_date": "date",
    "source_year": "int",
    "dengue_total": "double",
    "case_definition_standardised": "string",
    "s_res": "string",
    "t_res": "string",
    "uuid": "string",
    "region": "string",
}

_RESPONSE_COLUMNS = {"fetched_at": "timestamp_ntz", "status": "int", "body": "string"}

SCHEMAS = {
    "case_reports": {
        "row_id": "bigint",
        **SOURCE_COLUMNS,
        "received_at": "timestamp_ntz",
    },
    "case_files": {
        "file_id": "bigint",
        "file_name": "string",
        "received_at": "timestamp_ntz",
        "content": "string",
    },
    "forecast_requests": {
        "request_id": "bigint",
        "iso_a0": "string",
        "predict_at": "timestamp_ntz",
    },
    "country_coords": {"iso_a0": "string", "lat": "double", "lon": "double"},
    "climate_normals": {
        "month_no": "int",
        "temperature": "double",
        "precipitation": "double",
    },
    "weather_history": {
        "response_id": "bigint",
        "iso_a0": "string",
        "request_date": "date",
        **_RESPONSE_COLUMNS,
    },
    "weather_current": {
        "response_id": "bigint",
        "iso_a0": "string",
        **_RESPONSE_COLUMNS,
    },
    "station_responses": {
        "response_id": "bigint",
        "station_id": "string",
        "start_date": "date",
        "end_date": "date",
        **_RESPONSE_COLUMNS,
    },
    "model_predictions": {
        "run_id": "bigint",
        "model": "string",
        "split": "string",
        "row_id": "bigint",
        "report_date": "date",
        "y": "double",
        "pred": "double",
    },
}

# Caps the micro-batch size, which also limits the work lost when a batch fails.
BYTES_PER_TRIGGER = 64 * 2**30


def to_ddl(schema: dict[str, str]) -> str:
    return ", ".join(f"`{name}` {dtype}" for name, dtype in schema.items())


def enforce_schema(df: DataFrame, schema: dict[str, str], table: str) -> DataFrame:
    """Select the declared columns and cast them to their declared types, raising an error if any is missing."""
    require_columns(df, schema, table)
    if df.dtypes == list(schema.items()):
        return df
    return df.selectExpr(
        *(f"CAST(`{name}` AS {dtype}) AS `{name}`" for name, dtype in schema.items())
    )


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read ``<data_dir>/<table>.parquet`` (a file or a folder) and enforce its declared schema."""
    df = spark.read.parquet(f"{data_dir}/{table}.parquet")
    return enforce_schema(df, SCHEMAS[table], table)


def stream_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table as a stream of incoming Parquet files."""
    # A glob pattern lets the path match either a single file or a folder.
    return stream_parquet(spark, f"{data_dir}/{{{table}.parquet}}", SCHEMAS[table])


def stream_parquet(spark: SparkSession, path: str, schema: dict[str, str]) -> DataFrame:
    reader = spark.readStream.schema(to_ddl(schema))
    return reader.option("maxBytesPerTrigger", BYTES_PER_TRIGGER).parquet(path)


def normalize_reports(reports: DataFrame) -> DataFrame:
    """Add the location key and replace non-finite case counts with null. Operators expect reports in this form."""
    return with_columns(
        reports, {TARGET: finite(TARGET), LOCATION_ID: build_location_key()}
    )


def read_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return normalize_reports(read_table(spark, data_dir, "case_reports"))
