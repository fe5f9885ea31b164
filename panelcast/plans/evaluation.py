"""Jobs that evaluate all runs and models in the prediction log."""

from pyspark.sql import DataFrame, SparkSession

from panelcast.columns import COUNTRY, LOCATION_ID, REGION, ROW_ID
from panelcast.operators import blending, metrics, residuals, selection
from panelcast.operators.metrics import BY_MODEL, BY_SPLIT, RUN_ID, TIME_ORDER
from panelcast.operators.profile import histogram
from panelcast.operators.selection import BASE_MODEL
from panelcast.operators.slices import Ordering
from panelcast.operators.splits import sample_evenly
from panelcast.sources.run_metadata import read_run_records, write_run_records
from panelcast.sources.tables import read_reports, read_table
from panelcast.workspace import checkpoint, resolve_output_dir

# Number of points per actual vs. predicted chart.
VAL_POINTS = 500
TEST_POINTS = 200


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute five regression metrics for each logged model and split."""
    return metrics.regression_metrics(_read_predictions(spark, data_dir))


def time_series_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute directional accuracy, bias and MASE over each logged model's predictions in chronological order."""
    return metrics.series_metrics(_read_predictions(spark, data_dir))


def place_time_series_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute directional accuracy, bias and MASE per location, so that consecutive rows belong to the same series."""
    with_location = _read_predictions(spark, data_dir).join(
        read_reports(spark, data_dir).select(ROW_ID, LOCATION_ID), ROW_ID
    )
    return metrics.series_metrics(with_location, (*BY_SPLIT, LOCATION_ID))


def residual_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each logged model's mean residual and absolute error quantiles on the validation split."""
    return residuals.summarise_residuals(
        _read_predictions(spark, data_dir).filter("split = 'val'")
    )


def residual_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a histogram of the base forest's validation residuals, with 50 equal-width bins per run."""
    return histogram(
        _base_val_predictions(spark, data_dir).selectExpr(RUN_ID, "y - pred AS value"),
        (RUN_ID,),
    )


def errors_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the base forest's validation errors per run, for all regions and the five highest-MAE countries."""
    areas = read_table(spark, data_dir, "case_reports").select(ROW_ID, COUNTRY, REGION)
    return residuals.errors_by_area(
        _base_val_predictions(spark, data_dir).join(areas, ROW_ID)
    )


def residual_normal_qq(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute normal Q-Q plot points and the fitted line for the base forest's validation residuals."""
    return residuals.normal_qq(_base_val_predictions(spark, data_dir))


def even_error_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample evenly spaced holdout rows in chronological order, to plot actual vs. predicted values and residuals."""
    holdout = _read_predictions(spark, data_dir).filter("split IN ('val', 'test')")
    sampled = sample_evenly(
        holdout,
        Ordering(BY_SPLIT, TIME_ORDER),
        f"if(split = 'val', {VAL_POINTS}, {TEST_POINTS})",
    )
    return residuals.add_residuals(
        sampled.select(*BY_SPLIT, "position", ROW_ID, "y", "pred")
    )


def align_sequence_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align the sequence model's shorter output with all rows of its run, padding the first seven of each split."""
    predictions = read_table(spark, data_dir, "model_predictions")
    return residuals.align_predictions(predictions, "sequence", actuals_from="linear")


def model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each run's models by validation MAE, and report test metrics for the best model only."""
    return selection.leaderboard(_read_predictions(spark, data_dir))


def overfit_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the gap between train and validation performance for each logged model."""
    return selection.overfitting_metrics(_read_predictions(spark, data_dir))


def select_regularized_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each run's best tree model by accuracy and two overfitting thresholds, with a fallback score."""
    best_models = selection.select_best_models(
        _read_predictions(spark, data_dir), selection.REGULARIZED_RULE
    )
    return best_models.select(
        *BY_MODEL, "passed", "val_mae", "val_r2", "r2_gap", "mae_ratio", "score"
    )


def select_final_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each run's final model from the forests and ensembles, with a fallback score."""
    best_models = selection.select_best_models(
        _read_predictions(spark, data_dir), selection.FINAL_RULE
    )
    return best_models.select(
        *BY_MODEL, "passed", "val_mae", "val_r2", "r2_gap", "score"
    )


def compare_with_base_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's per-metric improvement over its run's base forest."""
    return selection.compare_with_base(
        selection.build_scorecard(_read_predictions(spark, data_dir))
    )


def search_blend_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate three blend weights for the base and tuned forests per run, balancing error against overfitting."""
    return blending.search_weights(_forest_pairs(spark, data_dir))


def blend_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Blend the base and tuned forest predictions for every row, using each run's best weights."""
    pairs = checkpoint(_forest_pairs(spark, data_dir))
    return blending.blend(pairs, blending.search_weights(pairs).filter("is_best"))


def write_run_metadata(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write one JSON record of final model metadata per training run, then read the records back and return them."""
    metadata_path = resolve_output_dir(spark, output_dir, "runs") / "run_metadata"
    write_run_records(
        selection.describe_final_models(_read_predictions(spark, data_dir)),
        metadata_path,
    )
    return read_run_records(metadata_path)


def _read_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.filter_scorable(read_table(spark, data_dir, "model_predictions"))


def _base_val_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read_predictions(spark, data_dir).filter(
        f"model = '{BASE_MODEL}' AND split = 'val'"
    )


def _forest_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return blending.pair_predictions(
        read_table(spark, data_dir, "model_predictions"), BASE_MODEL, "forest_tuned"
    )
