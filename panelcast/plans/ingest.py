"""Jobs that ingest source files and incrementally update stored tables."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from panelcast.columns import (
    CURATED_WINDOW_SIZES,
    CURATED_HISTORY_FEATURES,
    CURATED_LAGS,
    LOCATION_ID,
    ROW_ID,
)
from panelcast.operators import history, upserts
from panelcast.operators.lookup import LookupTable
from panelcast.sources import case_csv, case_files
from panelcast.sources.case_files import CaseFileStore
from panelcast.sources.commits import LoadId
from panelcast.sources.keyed_table import KeyedTable
from panelcast.sources.outcomes import ACCEPTED, read_outcome, write_by_outcome
from panelcast.sources.tables import SCHEMAS, read_reports, read_table
from panelcast.workspace import (
    checkpoint,
    checkpoint_with_metrics,
    resolve_output_dir,
    store,
)

# Reports received before the first cutoff form the initial load; each later cutoff ends an incremental load.
LOAD_CUTOFFS = (datetime(2024, 1, 1), datetime(2025, 1, 1))

LOCATION_FEATURES = (
    *CURATED_HISTORY_FEATURES,
    "historical_monthly_avg",
    "historical_monthly_max",
    "location_avg_cases",
)

# Each report load is identified by its maximum received_at, in microseconds since the epoch.
_ARRIVALS = "received_at"
_EPOCH = datetime(1970, 1, 1)


def import_case_csv(
    spark: SparkSession, csv_path: str, output_dir: str | None = None
) -> DataFrame:
    """Import CSV files into a data directory that the other jobs can read.

    Writes ``case_reports.parquet``, the validated lines (including rejected ones), and default climate normals
    and coordinates if the directory has none. Existing reports are never overwritten.
    """
    output_location = resolve_output_dir(spark, output_dir, "data")
    reports_location = output_location / "case_reports.parquet"
    if reports_location.exists():
        raise FileExistsError(f"{reports_location.path} already exists")
    validated_df = case_csv.read_case_csv(spark, csv_path)
    write_by_outcome(
        validated_df, output_location / "imported_lines", case_files.REASONS
    )
    default_builders = {
        "climate_normals": case_csv.default_normals,
        "country_coords": case_csv.default_coordinates,
    }
    for name, build_default in default_builders.items():
        build_default(spark).write.mode("ignore").parquet(
            (output_location / f"{name}.parquet").path
        )
    accepted_df = read_outcome(
        spark, [output_location / "imported_lines"], ACCEPTED, validated_df.schema
    )
    return store(accepted_df.select(*SCHEMAS["case_reports"]), reports_location)


def ingest_case_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load incoming CSV files into one typed table and quarantine malformed lines. No file is loaded twice."""
    return _load_case_files(spark, data_dir, output_dir).accepted().drop("received_at")


def rejected_case_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the quarantined lines with their raw text and rejection reason, to send back to the data provider."""
    return _load_case_files(spark, data_dir, output_dir).quarantine()


def merge_case_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert reports, then case file corrections, into a table of the current report per location and period."""
    output_location = resolve_output_dir(spark, output_dir, "merge")
    table = KeyedTable(
        output_location / "current_reports", upserts.VERSION_SCHEMA, upserts.UPSERT_KEYS
    )
    table.upsert(
        upserts.resolve_upserts(
            upserts.report_versions(read_reports(spark, data_dir)), table.read()
        )
    )
    accepted_df = _load_case_files(spark, data_dir, output_location.path).accepted()
    table.upsert(
        upserts.resolve_upserts(upserts.file_versions(accepted_df), table.read())
    )
    return table.read().drop("line_no")


def refresh_place_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cuts: Sequence[datetime] = LOAD_CUTOFFS,
) -> DataFrame:
    """Incrementally refresh the per-location feature table, upserting only the rows that each load changes.

    The table tracks a ``received_at`` watermark, and each load reads only the reports received at or after it.
    The load after the last cutoff has no upper bound. Existing rows are shuffled only for the affected locations.
    """
    schema = {**upserts.SERIES_SCHEMA, **dict.fromkeys(LOCATION_FEATURES, "double")}
    table = KeyedTable(
        resolve_output_dir(spark, output_dir, "refresh") / "place_features",
        schema,
        (ROW_ID,),
    )
    feature_families = (
        history.lag_features(CURATED_LAGS),
        history.rolling(CURATED_WINDOW_SIZES, ("mean", "std")),
        history.seasonal_features(),
        history.cumulative_features(),
    )
    reports_df = read_reports(spark, data_dir)
    for cutoff in (*cuts, None):
        watermark_micros = table.commits.last_applied(_ARRIVALS)
        watermark = (
            None
            if watermark_micros is None
            else _EPOCH + timedelta(microseconds=watermark_micros)
        )
        if not (watermark and cutoff and watermark >= cutoff):
            _apply_incremental_load(
                table,
                upserts.received_between(reports_df, watermark, cutoff),
                feature_families,
            )
    return table.read().select(ROW_ID, LOCATION_ID, *LOCATION_FEATURES)


def _apply_incremental_load(
    table: KeyedTable,
    batch_df: DataFrame,
    feature_families: Sequence[history.FeatureFamily],
) -> None:
    watermark_expr = f"timestampdiff(MICROSECOND, TIMESTAMP_NTZ'{_EPOCH.isoformat()}', max(received_at))"
    batch_df, metrics = checkpoint_with_metrics(
        batch_df.select(*upserts.SERIES_SCHEMA, "received_at"), latest=watermark_expr
    )
    if metrics["latest"] is None:
        return
    load_id = LoadId(_ARRIVALS, metrics["latest"])
    if not table.commits.folders():
        table.upsert(
            history.add_history_features(
                batch_df, history.PLACE_PANEL, *feature_families
            ),
            load_id,
        )
        return
    affected_locations = LookupTable.of(
        batch_df.select(LOCATION_ID).distinct(), (LOCATION_ID,)
    )
    existing_df = checkpoint(
        table.read(only=affected_locations.restrict).select(*upserts.SERIES_SCHEMA)
    )
    # Reports received exactly at the watermark are re-read, as more with that timestamp may have arrived since.
    new_reports_df, metrics = checkpoint_with_metrics(
        batch_df.join(existing_df, ROW_ID, "left_anti"), n="count(*)"
    )
    if metrics["n"]:
        changes_df = upserts.recompute_history_features(
            new_reports_df, existing_df, *feature_families
        )
        table.upsert(
            changes_df, None if table.commits.has_applied(load_id) else load_id
        )


def _load_case_files(
    spark: SparkSession, data_dir: str, output_dir: str | None
) -> CaseFileStore:
    file_store = CaseFileStore(
        resolve_output_dir(spark, output_dir, "ingest") / "case_files"
    )
    file_store.load(read_table(spark, data_dir, "case_files"))
    return file_store
