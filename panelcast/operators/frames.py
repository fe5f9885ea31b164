"""DataFrame helpers for projection, filtering and reshaping."""

from collections.abc import Iterable, Mapping, Sequence
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, expr
from pyspark.sql.types import NumericType

from panelcast.columns import COUNTRY, ROW_ID, START_DATE
from panelcast.functions.literals import double, texts
from panelcast.functions.numeric import finite, or_zero

_NOOP_COALESCE_PARTITIONS = 2**24


def alias_exprs(exprs: Mapping[str, str]) -> list[str]:
    return [f"{sql} AS `{name}`" for name, sql in exprs.items()]


def with_columns(rows: DataFrame, exprs: Mapping[str, str]) -> DataFrame:
    """Add or replace columns from SQL expressions in a single projection."""
    return rows.selectExpr(
        *alias_exprs({**{name: f"`{name}`" for name in rows.columns}, **exprs})
    )


def add_columns(rows: DataFrame, exprs: Mapping[str, str]) -> DataFrame:
    """Append new columns from SQL expressions."""
    return rows.selectExpr("*", *alias_exprs(exprs)) if exprs else rows


def aggregate(
    rows: DataFrame, keys: Sequence[str], agg_exprs: Mapping[str, str]
) -> DataFrame:
    """Group by ``keys`` and evaluate SQL aggregate expressions. Empty ``keys`` gives a global aggregate."""
    return rows.groupBy(*keys).agg(*map(expr, alias_exprs(agg_exprs)))


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def require_columns(
    rows: DataFrame, columns: Iterable[str], table_name: str
) -> DataFrame:
    """Raise ``ValueError`` if any required column is missing. Matching is case-insensitive."""
    existing = {name.lower() for name in rows.columns}
    missing = [name for name in columns if name.lower() not in existing]
    if missing:
        raise ValueError(f"{table_name} lacks the column(s) {', '.join(missing)}")
    return rows


def select_existing_columns(rows: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Select ``columns`` in the given order, skipping any that do not exist."""
    existing = set(rows.columns)
    return rows.selectExpr(*(f"`{name}`" for name in columns if name in existing))


def numeric_columns(rows: DataFrame, exclude: Iterable[str] = ()) -> list[str]:
    excluded = set(exclude)
    numeric_names = (
        column.name
        for column in rows.schema
        if isinstance(column.dataType, NumericType)
    )
    return [name for name in numeric_names if name not in excluded]


def fill_zero(rows: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Fill nulls with 0, leaving infinities unchanged."""
    return with_columns(rows, {name: or_zero(name) for name in columns})


def replace_non_finite(rows: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Cast the columns to double, replacing nulls, NaN and infinities with 0."""
    return with_columns(rows, {name: finite(name, otherwise="0D") for name in columns})


def filter_reports(
    reports: DataFrame,
    country: str | None = None,
    since: date | None = None,
    before: date | None = None,
    month: int | None = None,
) -> DataFrame:
    """Filter reports by any combination of country, start date range ``[since, before)`` and calendar month."""
    if country is not None:
        reports = reports.filter(col(COUNTRY) == country)
    if since is not None:
        reports = reports.filter(col(START_DATE) >= since)
    if before is not None:
        reports = reports.filter(col(START_DATE) < before)
    return reports if month is None else reports.filter(F.month(START_DATE) == month)


def sort_reports(
    reports: DataFrame, area_column: str = COUNTRY, num_partitions: int | None = None
) -> DataFrame:
    """Sort by area, start date and row ID, nulls last. Spark picks the partition count unless one is given."""
    order = [asc_nulls_last(name) for name in (area_column, START_DATE, ROW_ID)]
    return (
        reports.repartitionByRange(num_partitions, *order).sortWithinPartitions(*order)
        if num_partitions
        else reports.orderBy(*order)
    )


def break_codegen_stage(rows: DataFrame) -> DataFrame:
    """Start a new whole-stage codegen stage, separating downstream operators from a projection too large to fuse.

    The coalesce is a no-op: it neither merges partitions nor shuffles rows.
    """
    return rows.coalesce(_NOOP_COALESCE_PARTITIONS)


def melt(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Unpivot numeric columns into ``(slot, value)`` rows, where ``slot`` is the column's index.

    One small aggregate grouped by ``slot`` can then profile any number of columns in a single scan.
    """
    array_df = rows.selectExpr(
        f"array({', '.join(f'double({name})' for name in columns)}) AS cells"
    )
    return break_codegen_stage(array_df).selectExpr(
        "posexplode_outer(cells) AS (slot, value)"
    )


def slot_lookup_sql(values: Iterable[float | None]) -> str:
    """Return a SQL expression that indexes ``values`` by each melted row's ``slot``."""
    return f"get(array({', '.join(map(double, values))}), slot)"


def restore_column_names(
    slot_stats: DataFrame, columns: Sequence[str], output_column: str = "feature"
) -> DataFrame:
    """Replace ``slot`` with the original column name. Columns with no result get a row of nulls."""
    slot_names = slot_stats.sparkSession.range(
        len(columns), numPartitions=1
    ).selectExpr(
        "int(id) AS slot", f"array({texts(columns)})[int(id)] AS {output_column}"
    )
    return slot_names.join(slot_stats, "slot", "left").drop("slot")


def get_latest_records(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the latest record for each key, as determined by ``order``."""
    return last_rows(rows, keys, order, 1).drop("recency")


def last_rows(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], count: int
) -> DataFrame:
    """Return the last ``count`` rows for each key, with a ``recency`` rank where 1 is the latest.

    Spark also applies the rank limit before the shuffle, so a hot key shuffles at most ``count`` rows per task.
    """
    order_desc = ", ".join(f"{name} DESC" for name in order)
    recency_expr = (
        f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY {order_desc})"
    )
    return add_columns(rows, {"recency": recency_expr}).filter(f"recency <= {count}")


def ensure_parallelism(rows: DataFrame) -> DataFrame:
    """Repartition a scan with few splits across all cores before costly per-row work. Skip large scans and streams."""
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    needs_repartition = (
        not rows.isStreaming and 2 * rows.rdd.getNumPartitions() <= parallelism
    )
    return rows.repartition(parallelism) if needs_repartition else rows
