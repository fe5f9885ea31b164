"""Jobs that detect and treat outliers in the curated features."""

from pyspark.sql import DataFrame, SparkSession

from panelcast.columns import ROW_ID, SCREENED_COLUMNS, TARGET, lag_name, rolling_name
from panelcast.folders import Location
from panelcast.models.isolation import IsolationForest
from panelcast.models.preprocessing import winsor_bounds
from panelcast.operators import outliers
from panelcast.operators.feature_tables import build_screened_features
from panelcast.operators.frames import aggregate
from panelcast.operators.quantiles import Distributions
from panelcast.plans.inputs import key_features_of, load_or_build_features
from panelcast.session import run_concurrently
from panelcast.sources.tables import read_reports
from panelcast.workspace import (
    checkpoint,
    checkpoint_with_metrics,
    resolve_output_dir,
    store,
)

_RECENT_CASES = (lag_name(7), rolling_name("mean", 7))

ISOLATION_FOREST = IsolationForest(
    (TARGET, "temperature", "humidity", "rainfall", *_RECENT_CASES)
)
LONG_TAILED = (TARGET, *_RECENT_CASES, "rainfall")


def iqr_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count values outside the IQR bounds in the ten screened columns."""
    return outliers.iqr_outliers(
        Distributions.of(
            build_screened_features(read_reports(spark, data_dir)), SCREENED_COLUMNS
        )
    )


def zscore_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count values more than three standard deviations from the mean in the ten screened columns."""
    return outliers.zscore_outliers(
        Distributions.of(
            build_screened_features(read_reports(spark, data_dir)), SCREENED_COLUMNS
        )
    )


def isolation_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the most anomalous 10% of reports using an isolation forest on cases, recent history and weather."""
    features_df = key_features_of(spark, data_dir).select(
        ROW_ID, *ISOLATION_FOREST.columns
    )
    features_df, metrics = checkpoint_with_metrics(features_df, n="count(*)")
    return ISOLATION_FOREST.flag(features_df, metrics["n"]).select(
        ROW_ID, "score", "is_outlier_if"
    )


def winsorize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clip the target and nine screened features to their 1st and 99th percentiles, keeping every row."""
    screened_df = checkpoint(build_screened_features(read_reports(spark, data_dir)))
    return outliers.clip_columns(
        screened_df, winsor_bounds(Distributions.of(screened_df, SCREENED_COLUMNS))
    )


def log_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-transform the target and three long-tailed features."""
    features_df = key_features_of(spark, data_dir).select(ROW_ID, *LONG_TAILED)
    return outliers.add_log_columns(features_df, LONG_TAILED).drop(*LONG_TAILED)


def treat_outliers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compare three outlier detectors on the curated table and write three treated versions of it.

    The outputs are ``winsorized`` (the treatment used for training), ``with_logs`` and ``without_flagged``.
    """
    output_location = resolve_output_dir(spark, output_dir, "treated")
    features_df = load_or_build_features(spark, data_dir)
    distributions, flagged_df = run_concurrently(
        spark,
        [
            lambda: Distributions.of(features_df, SCREENED_COLUMNS),
            lambda: ISOLATION_FOREST.flag(features_df),
        ],
    )
    inliers_df = flagged_df.filter("NOT is_outlier_if").drop("score", "is_outlier_if")
    n_iqr_outliers, n_zscore_outliers, n_winsorized, n_log_transformed, n_inliers = (
        run_concurrently(
            spark,
            [
                lambda: _get_target_outlier_count(outliers.iqr_outliers(distributions)),
                lambda: _get_target_outlier_count(
                    outliers.zscore_outliers(distributions)
                ),
                lambda: _write_and_count(
                    outliers.clip_columns(features_df, winsor_bounds(distributions)),
                    output_location / "winsorized",
                ),
                lambda: _write_and_count(
                    outliers.add_log_columns(features_df, LONG_TAILED),
                    output_location / "with_logs",
                ),
                lambda: _write_and_count(
                    inliers_df, output_location / "without_flagged"
                ),
            ],
        )
    )
    agg_exprs = {
        "n_original": "count(*)",
        "flagged_iqr": f"{n_iqr_outliers}L",
        "flagged_zscore": f"{n_zscore_outliers}L",
        "flagged_isolation": "count_if(is_outlier_if)",
        "n_winsorized": f"{n_winsorized}L",
        "n_logged": f"{n_log_transformed}L",
        "n_after_removal": f"{n_inliers}L",
    }
    return aggregate(flagged_df, (), agg_exprs)


def _get_target_outlier_count(outlier_counts_df: DataFrame) -> int:
    return outlier_counts_df.filter(f"feature = '{TARGET}'").first()["n_outliers"]


def _write_and_count(df: DataFrame, table: Location) -> int:
    return store(df, table).count()
