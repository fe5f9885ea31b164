"""Determine which rows of a stored table an incoming batch inserts or updates."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from panelcast.columns import END_DATE, LOCATION_ID, ROW_ID, START_DATE, TARGET
from panelcast.functions.calendar import date_sort_key_nulls_last
from panelcast.operators.frames import (
    add_columns,
    aggregate,
    alias_exprs,
    get_latest_records,
)
from panelcast.operators.history import PLACE_PANEL, FeatureFamily, add_history_features
from panelcast.operators.lookup import join_lookup
from panelcast.sources.tables import SOURCE_COLUMNS

UPSERT_KEYS = (LOCATION_ID, START_DATE, END_DATE)
VERSION_SCHEMA = {
    LOCATION_ID: "string",
    START_DATE: "date",
    END_DATE: "date",
    TARGET: "double",
    "received_at": "timestamp_ntz",
    "origin": "string",
    "origin_id": "bigint",
    "line_no": "int",
}
SERIES_SCHEMA = {
    ROW_ID: "bigint",
    LOCATION_ID: "string",
    START_DATE: "date",
    TARGET: "double",
}

# The latest received_at takes precedence. Ties prefer files over reports, then the higher id, then the later line.
_PRECEDENCE = "struct(received_at, origin = 'file' AS is_file, origin_id, line_no)"


def report_versions(reports: DataFrame, extra_columns: Sequence[str] = ()) -> DataFrame:
    return _to_versions(reports, "report", ROW_ID, "0", extra_columns)


def file_versions(
    file_lines: DataFrame, extra_columns: Sequence[str] = ()
) -> DataFrame:
    return _to_versions(file_lines, "file", "file_id", "line_no", extra_columns)


def resolve_upserts(versions: DataFrame, current: DataFrame) -> DataFrame:
    """Return the latest of ``versions`` per location and period, if it is new or supersedes the row in ``current``.

    Precedence depends only on row values, so batches can arrive out of order or be replayed.
    """
    latest = get_latest_records(versions, UPSERT_KEYS, (_PRECEDENCE,))
    existing = current.selectExpr(
        *(f"{name} AS _held_{name}" for name in UPSERT_KEYS), f"{_PRECEDENCE} AS _held"
    )
    conditions = [
        *(f"{name} = _held_{name}" for name in UPSERT_KEYS),
        f"_held >= {_PRECEDENCE}",
    ]
    return latest.join(existing, expr(" AND ".join(conditions)), "left_anti")


def current_reports(reports: DataFrame, file_lines: DataFrame) -> DataFrame:
    """Return the latest version for each location and period, with all source columns.

    The new ``row_id`` has the end date in its high bits, so reports sharing a location and start date sort by end date.
    """
    extra_columns = [name for name in SOURCE_COLUMNS if name not in VERSION_SCHEMA]
    versions = report_versions(reports, extra_columns).unionByName(
        file_versions(file_lines, extra_columns)
    )
    row_id = f"shiftleft(bigint(unix_date({END_DATE})), 40) + shiftrightunsigned(xxhash64({LOCATION_ID}, {START_DATE}), 24)"
    return add_columns(
        get_latest_records(versions, UPSERT_KEYS, (_PRECEDENCE,)), {ROW_ID: row_id}
    )


def received_between(
    reports: DataFrame, since: datetime | None, before: datetime | None
) -> DataFrame:
    """Filter to ``received_at`` in ``[since, before)``. Both predicates are pushed down to the scan."""
    for op, bound in ((">=", since), ("<", before)):
        reports = (
            reports.filter(f"received_at {op} TIMESTAMP_NTZ'{bound.isoformat()}'")
            if bound
            else reports
        )
    return reports


def recompute_history_features(
    new_reports: DataFrame, stored_reports: DataFrame, *families: FeatureFamily
) -> DataFrame:
    """Compute features for new reports and for stored reports that sort after a new report for the same location."""
    sort_key = f"struct({date_sort_key_nulls_last(START_DATE)} AS day, {ROW_ID})"
    first_new_keys = aggregate(
        new_reports, (LOCATION_ID,), {"_first_new": f"min({sort_key})"}
    )
    first_new_keys = first_new_keys.selectExpr(
        LOCATION_ID,
        "_first_new.day AS _first_day",
        f"_first_new.{ROW_ID} AS _first_row",
    )
    series = stored_reports.select(*SERIES_SCHEMA).unionByName(
        new_reports.select(*SERIES_SCHEMA)
    )
    series = join_lookup(series, first_new_keys, (LOCATION_ID,)).filter(
        "_first_row IS NOT NULL"
    )
    is_affected = f"{sort_key} >= struct(_first_day AS day, _first_row AS {ROW_ID})"
    return (
        add_history_features(series, PLACE_PANEL, *families)
        .filter(is_affected)
        .drop("_first_day", "_first_row")
    )


def _to_versions(
    df: DataFrame,
    origin: str,
    origin_id: str,
    line_no: str,
    extra_columns: Sequence[str],
) -> DataFrame:
    lineage = {"origin": f"'{origin}'", "origin_id": origin_id, "line_no": line_no}
    return df.dropna(subset=[START_DATE, END_DATE]).selectExpr(
        *UPSERT_KEYS, TARGET, "received_at", *alias_exprs(lineage), *extra_columns
    )
