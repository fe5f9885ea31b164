"""Storage for the curated feature table: Parquet for Spark jobs and CSV for other consumers."""

import math

from pyspark.sql import DataFrame

from panelcast.columns import (
    COUNTRY,
    CURATED_FEATURES,
    CURATED_INTEGER_FEATURES,
    REGION,
    ROW_ID,
    START_DATE,
    TARGET,
)
from panelcast.folders import Location
from panelcast.functions.literals import INFINITY
from panelcast.operators.frames import alias_exprs, sort_reports
from panelcast.sources.tables import enforce_schema, to_ddl

CURATED_SCHEMA = {
    COUNTRY: "string",
    START_DATE: "date",
    TARGET: "double",
    REGION: "string",
    **{
        name: "int" if name in CURATED_INTEGER_FEATURES else "double"
        for name in CURATED_FEATURES
    },
}
KEYED_CURATED_SCHEMA = {ROW_ID: "bigint", **CURATED_SCHEMA}

# Multiline CSV is not splittable (one task reads each file), so limit files to about 250 MB.
ROWS_PER_CSV_FILE = 500_000

# Sort tasks buffer their rows, so the task count scales with the row count. It is capped to fit five-digit part numbers.
_MIN_ROWS_PER_SORT_TASK = 10_000
_MAX_SORTED_ROWS = 250_000
_MAX_SORTING_TASKS = 100_000

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "dateFormat": "yyyy-MM-dd",
    "encoding": "UTF-8",
}


def read_feature_table(table: Location) -> DataFrame:
    """Read the Parquet feature table, raising an error if a column is missing."""
    return enforce_schema(
        table.spark.read.parquet(table.path), KEYED_CURATED_SCHEMA, "The feature table"
    )


def write_csv(df: DataFrame, folder: Location) -> None:
    """Overwrite ``folder`` with CSV files with headers. Nulls become empty fields; infinities, ``inf`` or ``-inf``."""
    exprs = {
        name: _format_infinities(name) if dtype == "double" else name
        for name, dtype in df.dtypes
    }
    writer = (
        df.selectExpr(*alias_exprs(exprs))
        .write.mode("overwrite")
        .option("maxRecordsPerFile", ROWS_PER_CSV_FILE)
    )
    writer.csv(
        folder.path,
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        emptyValue="",
        **_CSV_OPTIONS,
    )


def write_feature_csv(
    features: DataFrame, folder: Location, columns: list[str], area: str = COUNTRY
) -> None:
    """Write CSV files that are globally sorted by area, start date and row ID when read in filename order.

    The input is evaluated several times (count, sample and sort), so pass a materialized table.
    """
    n_rows = features.count()
    parallelism = features.sparkSession.sparkContext.defaultParallelism
    tasks_per_core = math.ceil(n_rows / (parallelism * _MAX_SORTED_ROWS))
    n_partitions = max(
        1,
        min(
            tasks_per_core * parallelism,
            n_rows // _MIN_ROWS_PER_SORT_TASK,
            _MAX_SORTING_TASKS,
        ),
    )
    write_csv(sort_reports(features, area, n_partitions).selectExpr(*columns), folder)


def read_feature_csv(
    folder: Location, schema: dict[str, str] = KEYED_CURATED_SCHEMA
) -> DataFrame:
    """Read the output of :func:`write_feature_csv`. A header mismatch or malformed field fails the job."""
    return folder.spark.read.csv(
        folder.path,
        schema=to_ddl(schema),
        enforceSchema=False,
        mode="FAILFAST",
        multiLine=True,
        positiveInf="inf",
        negativeInf="-inf",
        **_CSV_OPTIONS,
    )


def _format_infinities(value: str) -> str:
    return f"CASE {value} WHEN {INFINITY} THEN 'inf' WHEN -{INFINITY} THEN '-inf' ELSE string({value}) END"
