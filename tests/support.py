"""Helpers for building small inputs and comparing tables."""

import os
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from datetime import date, datetime, timedelta
from itertools import count
from pathlib import Path
from unittest.mock import patch

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from panelcast.folders import Location
from panelcast.sources.tables import SCHEMAS, normalize_reports

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


def stop() -> None:
    raise SimulatedCrash


@contextmanager
def stopped_at_commit(number: int) -> Iterator[None]:
    """Simulate a crash just before the ``number``-th commit, after its data has been written."""
    original_commit = Location.commit_json
    counter = count(1)
    with patch.object(
        Location,
        "commit_json",
        lambda *args: stop() if next(counter) == number else original_commit(*args),
    ):
        yield


def get_test_data_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


@contextmanager
def settings(spark: SparkSession, values: dict) -> Iterator[None]:
    for key, value in values.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key in values:
            spark.conf.unset(key)


def make_report(
    row_id: int,
    start: date | None,
    cases: float | None,
    country: str | None = "AAA",
    **overrides,
) -> dict:
    """Build a weekly report row. Use ``overrides`` to set any column."""
    return {
        "row_id": row_id,
        "iso_a0": country,
        "region": "North",
        "calendar_start_date": start,
        "calendar_end_date": start and start + timedelta(days=6),
        "dengue_total": cases,
        "received_at": datetime(2023, 1, 1),
        **overrides,
    }


def make_weekly_reports(
    case_counts: Iterable[float | None], first_id: int = 1, **overrides
) -> list[dict]:
    """Build consecutive weekly reports for a single location."""
    start = date(2020, 1, 6)
    return [
        make_report(first_id + i, start + timedelta(weeks=i), cases, **overrides)
        for i, cases in enumerate(case_counts)
    ]


def make_df(spark: SparkSession, **columns: Sequence) -> DataFrame:
    return spark.createDataFrame(
        pa.table({name: pa.array(values) for name, values in columns.items()})
    )


def make_table_df(
    spark: SparkSession, table_name: str, rows: Sequence[dict]
) -> DataFrame:
    return spark.createDataFrame(_arrow_table(table_name, rows))


def make_reports_df(spark: SparkSession, rows: Sequence[dict]) -> DataFrame:
    return normalize_reports(make_table_df(spark, "case_reports", rows))


def write_tables(folder: Path, **tables: Sequence[dict]) -> str:
    """Append one Parquet file to each given table in ``folder``. Any other missing tables are created empty."""
    for table_name in SCHEMAS:
        table_dir = folder / f"{table_name}.parquet"
        if table_name in tables or not table_dir.exists():
            table_dir.mkdir(parents=True, exist_ok=True)
            part_path = table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
            pq.write_table(
                _arrow_table(table_name, tables.get(table_name, ())), part_path
            )
    return str(folder)


def read_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def run_sql(data_dir: str, query: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table_name in SCHEMAS:
            path = Path(data_dir) / f"{table_name}.parquet"
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(table_name)
        return pa.table(connection.sql(query))


def ridge_predictions(
    train_pdf: pd.DataFrame,
    test_pdf: pd.DataFrame,
    features: list[str],
    alpha: float = 1,
) -> np.ndarray:
    """Return ridge regression predictions, solving an augmented least-squares system with an unpenalized intercept."""
    x_train, x_test = (
        np.column_stack([np.ones(len(pdf)), pdf[features]])
        for pdf in (train_pdf, test_pdf)
    )
    x_augmented = np.vstack([x_train, np.sqrt(alpha) * np.eye(1 + len(features))[1:]])
    return (
        x_test
        @ np.linalg.lstsq(
            x_augmented, np.append(train_pdf["y"], np.zeros(len(features))), rcond=1e-10
        )[0]
    )


def collect_by_key(df: DataFrame, key: str = "row_id") -> dict:
    return {row[key]: row.asDict() for row in df.collect()}


def column(df: DataFrame, name: str, order: str = "row_id") -> list:
    return [row[name] for row in sorted(df.collect(), key=lambda row: row[order])]


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match, ignoring order. Floats are compared with a tolerance."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert sorted(actual.column_names) == sorted(expected.column_names)
    assert actual.num_rows == expected.num_rows
    sort_cols = [
        f.name
        for f in actual.schema
        if not pa.types.is_floating(f.type) and not pa.types.is_nested(f.type)
    ]
    actual, expected = (
        table.sort_by([(name, "ascending") for name in sort_cols])
        for table in (actual, expected)
    )
    for name in [
        *sort_cols,
        *(name for name in actual.column_names if name not in sort_cols),
    ]:
        _assert_same_values(
            name, actual[name].combine_chunks(), expected[name].combine_chunks()
        )


def _arrow_table(table_name: str, rows: Sequence[dict]) -> pa.Table:
    schema = pa.schema(
        {field: _ARROW_TYPES[dtype] for field, dtype in SCHEMAS[table_name].items()}
    )
    return pa.Table.from_pylist(list(rows), schema)


def _assert_same_values(name: str, actual: pa.Array, expected: pa.Array) -> None:
    assert actual.is_null().equals(
        expected.is_null()
    ), f"{name} has nulls in other places"
    if pa.types.is_list(actual.type):
        assert actual.value_lengths().equals(
            expected.value_lengths()
        ), f"{name} has lists of other lengths"
        _assert_same_values(name, actual.flatten(), expected.flatten())
        return
    assert actual.type == expected.type, f"{name} is {actual.type}, not {expected.type}"
    actual_values, expected_values = (
        array.drop_null().to_numpy(zero_copy_only=False) for array in (actual, expected)
    )
    if pa.types.is_floating(actual.type):
        np.testing.assert_allclose(
            actual_values,
            expected_values,
            rtol=1e-9,
            atol=1e-8,
            equal_nan=False,
            err_msg=name,
        )
    else:
        np.testing.assert_array_equal(actual_values, expected_values, err_msg=name)
