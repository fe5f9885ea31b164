"""Jobs that evaluate model accuracy by year, area and weather source."""

import math
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, Row, SparkSession

from panelcast.models import studies
from panelcast.models.bundle import Bundle
from panelcast.models.linear import Ridge
from panelcast.models.preprocessing import prepare_training_data
from panelcast.operators.feature_tables import with_weather
from panelcast.operators.metrics import error_metrics
from panelcast.plans.inputs import (
    WEATHER_SOURCES,
    curated_table_of,
    load_or_build_features,
    load_training_data,
    weather_source,
)
from panelcast.session import run_concurrently
from panelcast.workspace import resolve_output_dir, store


def backtest_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each year against two naive baselines, training only on earlier years and without leaky features."""
    return studies.backtest(load_or_build_features(spark, data_dir))


def compare_area_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model for every region and country, and report where it outperforms the global model."""
    return studies.compare_areas(load_training_data(spark, data_dir))


def compare_weather_sources(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    sources: Sequence[str] = WEATHER_SOURCES,
) -> DataFrame:
    """Train a ridge model for each weather source, and select the one with the lowest validation MAE.

    The case features are built once. The selected model is saved to ``<output_dir>/model`` with its source name.
    """
    sources = list(dict.fromkeys(sources))
    base_df = store(curated_table_of(spark, data_dir, source=sources[0]))

    def train_and_evaluate(source: str) -> tuple[Bundle, dict[str, Row]]:
        features_df = (
            base_df
            if source == sources[0]
            else store(with_weather(base_df, weather_source(spark, data_dir, source)))
        )
        data = prepare_training_data(features_df)
        model = Ridge().fit(data)
        metric_rows = (
            error_metrics(model.predict(data.rows), ("split",)).drop("mape").collect()
        )
        return Bundle.of(data, model, model="ridge", weather_source=source), {
            row["split"]: row for row in metric_rows
        }

    bundles, metrics = zip(
        *run_concurrently(
            spark, [partial(train_and_evaluate, source) for source in sources]
        )
    )
    val_maes = [
        (
            round(metrics_by_split["val"]["mae"], 8)
            if "val" in metrics_by_split
            else math.inf
        )
        for metrics_by_split in metrics
    ]
    best_index = val_maes.index(min(val_maes))
    bundles[best_index].save(resolve_output_dir(spark, output_dir, "weather") / "model")
    rows = [
        (name, *row, name == sources[best_index])
        for name, metrics_by_split in zip(sources, metrics)
        for row in metrics_by_split.values()
    ]
    schema = "source string, split string, n bigint, mae double, rmse double, r2 double, selected boolean"
    return spark.createDataFrame(rows, schema)
