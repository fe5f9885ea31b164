"""Streaming jobs. Rerun a job with the same ``output_dir`` to process the files that arrived since its last run.

No job uses a watermark: reports may be years late, and state is bounded by countries, dates and locations.
"""

from pyspark.sql import DataFrame, SparkSession

from panelcast.columns import (
    COUNTRY,
    LOCATION_ID,
    ROW_ID,
    START_DATE,
    TARGET,
    TEMPERATURE_FLAGS,
    WEATHER_VALUES,
)
from panelcast.folders import Location
from panelcast.functions.numeric import or_zero
from panelcast.functions.weather import weather_flags
from panelcast.models.bundle import Bundle
from panelcast.models.linear import Ridge
from panelcast.operators import weather
from panelcast.operators.feature_tables import add_period_features
from panelcast.operators.frames import add_columns, aggregate
from panelcast.plans.inputs import curated_table_of
from panelcast.sources.case_files import CaseFileStore
from panelcast.sources.commits import LoadId
from panelcast.sources.feature_files import KEYED_CURATED_SCHEMA, read_feature_table
from panelcast.sources.keyed_table import KeyedTable
from panelcast.sources.steps import Steps
from panelcast.sources.tables import (
    read_table,
    stream_parquet,
    stream_table,
    normalize_reports,
)
from panelcast.sources.weather_responses import judge_current
from panelcast.streaming import place_state
from panelcast.streaming.sinks import append_to_table, for_each_batch, upsert_aggregate
from panelcast.workspace import resolve_output_dir, store


def stream_ingest_case_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest case files incrementally and return the audit of accepted and rejected lines per file."""
    job_dir = resolve_output_dir(spark, output_dir, "stream")
    case_store = CaseFileStore(job_dir / "case_files")
    files_df = stream_table(spark, data_dir, "case_files")
    for_each_batch(
        files_df,
        job_dir / "case_file_stream",
        lambda batch_df, _: case_store.load(batch_df),
    )
    return case_store.audit()


def stream_enrich_reports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Enrich incoming reports with their location ID, season, coordinates and seasonal weather."""
    reports_df = add_period_features(_read_report_stream(spark, data_dir))
    reports_df = weather.add_coordinates(
        reports_df, read_table(spark, data_dir, "country_coords")
    )
    enriched_df = weather.add_seasonal_weather(
        reports_df, read_table(spark, data_dir, "climate_normals")
    ).select(
        ROW_ID,
        LOCATION_ID,
        "month",
        "is_rainy_season",
        "period_length",
        "cases_per_day",
        "lat",
        "lon",
        "temperature",
        "rainfall",
        *TEMPERATURE_FLAGS,
    )
    return append_to_table(
        enriched_df,
        resolve_output_dir(spark, output_dir, "stream") / "enriched_reports",
    )


def stream_country_date_totals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain case totals per country and date as reports arrive, including reports that are years late."""
    keys = (COUNTRY, START_DATE)
    agg_exprs = {
        "n_reports": "count(*)",
        "total_cases": or_zero(f"sum({TARGET})"),
        "last_received_at": "max(received_at)",
    }
    totals_df = aggregate(
        _read_report_stream(spark, data_dir).dropna(subset=keys), keys, agg_exprs
    )
    return upsert_aggregate(
        totals_df,
        resolve_output_dir(spark, output_dir, "stream") / "country_date_totals",
        keys,
    )


def stream_place_state(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain each location's latest case count, rolling means and trend as reports arrive out of order."""
    state_dir = resolve_output_dir(spark, output_dir, "stream") / "place_state"
    state_table = KeyedTable(
        state_dir / "table", place_state.STATE_SCHEMA, (LOCATION_ID,)
    )

    def upsert_batch(batch_df: DataFrame, load_id: LoadId) -> None:
        state_table.upsert(
            place_state.update_states(batch_df, state_table.read()), load_id
        )

    for_each_batch(_read_report_stream(spark, data_dir), state_dir, upsert_batch)
    return place_state.summarize_states(state_table.read())


def stream_latest_weather(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain the latest valid weather reading per country as responses arrive."""
    validated_df = judge_current(stream_table(spark, data_dir, "weather_current"))
    reading_expr = f"struct({', '.join((*weather.RESPONSE_ORDER, *WEATHER_VALUES))})"
    latest_df = aggregate(
        validated_df,
        (COUNTRY,),
        {"reading": f"max(if(reason IS NULL, {reading_expr}, NULL))"},
    )
    fields = (
        f"reading.{name}" for name in ("response_id", "fetched_at", *WEATHER_VALUES)
    )
    readings_df = add_columns(
        latest_df.filter("reading IS NOT NULL").selectExpr(COUNTRY, *fields),
        weather_flags(),
    )
    return upsert_aggregate(
        readings_df,
        resolve_output_dir(spark, output_dir, "stream") / "latest_weather",
        (COUNTRY,),
    )


def stream_score_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Score feature rows with a saved model as they arrive.

    Each input batch is a Parquet directory in ``<output_dir>/arriving_features``. The first run writes the curated
    table there and, unless ``model_dir`` is set, saves a ridge model. Later runs skip training and score only new files.
    """
    job_dir = resolve_output_dir(spark, output_dir, "stream")
    landing_dir = job_dir / "arriving_features"
    curated_dir = landing_dir / "curated"
    bundle_dir = Location(spark, str(model_dir)) if model_dir else job_dir / "model"
    setup = Steps(job_dir, inputs="first run")
    setup.run(
        "arriving_features",
        lambda: store(curated_table_of(spark, data_dir), curated_dir),
    )
    if not model_dir:
        setup.run(
            "stream_model",
            lambda: Bundle.train(read_feature_table(curated_dir), Ridge()).save(
                bundle_dir
            ),
        )
    scored_df = Bundle.load(bundle_dir).score(
        stream_parquet(spark, (landing_dir / "*").path, KEYED_CURATED_SCHEMA)
    )
    return append_to_table(
        scored_df.select(ROW_ID, "prediction"), job_dir / "predictions"
    )


def _read_report_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return normalize_reports(stream_table(spark, data_dir, "case_reports"))
