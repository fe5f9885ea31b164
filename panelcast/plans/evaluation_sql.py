"""DuckDB reference queries for the evaluation jobs."""

from panelcast.plans.common_sql import REPORTS, expand_template, histogram_sql

_PREDICTIONS = "(SELECT DISTINCT *, y - pred AS e FROM model_predictions WHERE isfinite(y) AND isfinite(pred))"
_BASE_VAL_PREDICTIONS = (
    f"(SELECT * FROM {_PREDICTIONS} WHERE model = 'random_forest' AND split = 'val')"
)
_R2 = "CASE WHEN min(y) = max(y) THEN bool_and(e = 0)::DOUBLE ELSE 1 - sum(e * e) / (count(*) * var_pop(y)) END"

REGRESSION_METRICS_SQL = f"""
SELECT run_id, model, split, count(*) AS n, avg(abs(e)) AS mae, sqrt(avg(e * e)) AS rmse,
    100 * avg(abs(e / (y + 1))) FILTER (y <> -1) AS mape, {_R2} AS r2, median(abs(e)) AS median_ae
FROM {_PREDICTIONS} GROUP BY ALL
"""


def _series_metrics_sql(relation: str, keys: str) -> str:
    return f"""
SELECT {keys}, count(*) AS n,
    coalesce(100 * avg(((step > 0) = (predicted_step > 0))::INT), 0) AS directional_accuracy,
    avg(-e) AS bias, avg(abs(e)) / (avg(abs(step)) + 1e-10) AS mase
FROM (
    SELECT *, y - lag(y) OVER series AS step, pred - lag(pred) OVER series AS predicted_step
    FROM {relation} WINDOW series AS (PARTITION BY {keys} ORDER BY report_date, row_id)
)
GROUP BY ALL
"""


SERIES_METRICS_SQL = _series_metrics_sql(_PREDICTIONS, "run_id, model, split")

PLACE_SERIES_METRICS_SQL = _series_metrics_sql(
    f"{_PREDICTIONS} JOIN (SELECT row_id, location_id FROM {REPORTS}) USING (row_id)",
    "run_id, model, split, location_id",
)

RESIDUAL_SUMMARY_SQL = f"""
SELECT run_id, model, count(*) AS n, avg(e) AS mean_error, median(abs(e)) AS median_ae,
    quantile_cont(abs(e), 0.95) AS p95_ae, quantile_cont(abs(e), 0.99) AS p99_ae, max(abs(e)) AS max_ae
FROM {_PREDICTIONS} WHERE split = 'val' GROUP BY ALL
"""

RESIDUAL_HISTOGRAM_SQL = histogram_sql(
    f"SELECT run_id, e AS v FROM {_BASE_VAL_PREDICTIONS}", "run_id"
)

ERRORS_BY_AREA_SQL = f"""
WITH located AS (
    SELECT run_id, abs(e) AS v, unnest(['region', 'country']) AS area_level, unnest([region, iso_a0]) AS area
    FROM {_BASE_VAL_PREDICTIONS} JOIN case_reports USING (row_id)
)
SELECT run_id, area_level, area, count(*) AS n, avg(v) AS mean_ae, median(v) AS median_ae, stddev_samp(v) AS std_ae,
    (row_number() OVER (PARTITION BY run_id, area_level ORDER BY mean_ae DESC, area))::INT AS position
FROM located WHERE area NOTNULL GROUP BY run_id, area_level, area QUALIFY area_level = 'region' OR position <= 5
"""

EVEN_ERROR_SAMPLE_SQL = f"""
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY run_id, model, split ORDER BY report_date, row_id) - 1 AS position
    FROM {_PREDICTIONS} WHERE split IN ('val', 'test')
),
sizes AS (
    SELECT run_id, model, split, count(*) AS n, least(count(*), if(split = 'val', 500, 200)) AS m
    FROM numbered GROUP BY run_id, model, split
),
wanted AS (SELECT run_id, model, split, unnest(range(m)) * (n - 1) // greatest(m - 1, 1) AS position FROM sizes)
SELECT run_id, model, split, position, row_id, y, pred, e AS residual, abs(e) AS abs_error
FROM numbered JOIN wanted USING (run_id, model, split, position)
"""

ALIGNED_SEQUENCE_PREDICTIONS_SQL = """
WITH logged AS (SELECT DISTINCT * FROM model_predictions),
matched AS (
    SELECT *, row_number() OVER ordered AS number,
        first_value(own IGNORE NULLS) OVER (ordered ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS head
    FROM (SELECT * FROM logged WHERE model = 'linear')
    LEFT JOIN (SELECT run_id, row_id, pred AS own FROM logged WHERE model = 'sequence' AND isfinite(pred))
        USING (run_id, row_id)
    WHERE run_id IN (SELECT run_id FROM logged WHERE model = 'sequence')
    WINDOW ordered AS (PARTITION BY run_id, split ORDER BY report_date, row_id)
)
SELECT run_id, row_id, split, CASE WHEN isfinite(y) THEN y END AS y,
    coalesce(own, CASE WHEN number <= 7 THEN head END) AS pred, own ISNULL AND number <= 7 AND head NOTNULL AS padded
FROM matched
"""

_METRIC_NAMES = (
    "n",
    "mae",
    "rmse",
    "mape",
    "r2",
    "median_ae",
    "directional_accuracy",
    "bias",
    "mase",
)

# One row per run and model, with a column for each split and metric.
_SCORECARD = f"""(
    SELECT run_id, model,
        {expand_template("max(@) FILTER (split = 'train') AS train_@", _METRIC_NAMES)},
        {expand_template("max(@) FILTER (split = 'val') AS val_@", _METRIC_NAMES)},
        {expand_template("max(@) FILTER (split = 'test') AS test_@", _METRIC_NAMES)},
        train_r2 - val_r2 AS r2_gap
    FROM ({REGRESSION_METRICS_SQL}) JOIN ({SERIES_METRICS_SQL}) USING (run_id, model, split, n)
    GROUP BY run_id, model
)"""

LEADERBOARD_SQL = f"""
SELECT run_id, model, position, val_mae, val_rmse, val_mape, val_r2, val_directional_accuracy, val_bias,
    {expand_template("CASE WHEN position = 1 THEN test_@ END AS test_@", _METRIC_NAMES[1:])}
FROM (
    SELECT *, (row_number() OVER (
        PARTITION BY run_id ORDER BY val_mae,
            list_position(['linear', 'ridge', 'random_forest', 'boosted_trees', 'sequence'], model) NULLS LAST, model
    ))::INT AS position
    FROM {_SCORECARD} WHERE val_n > 0
)
"""

OVERFITTING_SQL = f"""
SELECT run_id, model, train_mae, val_mae, train_r2, val_r2, r2_gap,
    CASE WHEN train_mae = 0 THEN 'inf'::DOUBLE ELSE val_mae / train_mae END AS mae_ratio,
    r2_gap < 0.02 AND val_r2 > 0.95 AS target_met
FROM {_SCORECARD} WHERE train_n > 0 AND val_n > 0
"""


def _best_model_sql(
    candidates: list[str], passed: str, score: str, figures: str
) -> str:
    return f"""
SELECT run_id, model, {passed} AS passed, {figures}, {score} AS score
FROM ({OVERFITTING_SQL}) WHERE list_contains({candidates}, model)
QUALIFY row_number() OVER (
    PARTITION BY run_id ORDER BY passed DESC, if(passed, val_mae, -score), list_position({candidates}, model)
) = 1
"""


BEST_REGULARIZED_MODELS_SQL = _best_model_sql(
    ["random_forest", "forest_tuned", "extra_trees", "boosted_trees"],
    passed="target_met AND mae_ratio < 2",
    score="val_r2 - 10 * r2_gap - 0.1 * mae_ratio",
    figures="val_mae, val_r2, r2_gap, mae_ratio",
)

FINAL_MODELS_SQL = _best_model_sql(
    [
        "random_forest",
        "forest_tuned",
        "forest_aggressive",
        "weighted_ensemble",
        "voting_ensemble",
    ],
    passed="target_met",
    score="100 * val_r2 - 1000 * r2_gap - 0.1 * val_mae",
    figures="val_mae, val_r2, r2_gap",
)

BASE_COMPARISON_SQL = f"""
WITH figures AS (
    SELECT run_id, model, metric, value FROM {_SCORECARD}
    UNPIVOT (value FOR metric IN (train_r2, val_r2, test_r2, r2_gap, val_mae, test_mae, test_rmse))
),
pairs AS (
    SELECT run_id, other.model, metric, base.value AS base_value, other.value AS model_value,
        if(suffix(metric, '_r2'), model_value - base_value, base_value - model_value) AS gain
    FROM figures AS other JOIN figures AS base USING (run_id, metric)
    WHERE base.model = 'random_forest' AND other.model <> 'random_forest'
)
SELECT * EXCLUDE (gain), if(base_value > 0, 100 * gain / base_value, 0) AS improvement_pct, gain > 0 AS improved
FROM pairs
"""

_BLENDS = f"""(
    SELECT *, (base_pct * base_pred + (100 - base_pct) * tuned_pred) / 100 AS pred, y - pred AS e FROM (
        SELECT run_id, row_id, base.split, base.y, base.pred AS base_pred, tuned.pred AS tuned_pred,
            unnest([30, 50, 70]) AS base_pct
        FROM {_PREDICTIONS} AS base JOIN {_PREDICTIONS} AS tuned USING (run_id, row_id)
        WHERE base.model = 'random_forest' AND tuned.model = 'forest_tuned'
    )
)"""

BLEND_WEIGHTS_SQL = f"""
WITH figures AS (SELECT run_id, base_pct, split, avg(abs(e)) AS mae, {_R2} AS r2 FROM {_BLENDS} GROUP BY ALL)
SELECT run_id, base_pct, val.mae AS val_mae, train.r2 AS train_r2, val.r2 AS val_r2, train_r2 - val_r2 AS r2_gap,
    val_mae + 1000 * r2_gap AS score, row_number() OVER (PARTITION BY run_id ORDER BY score, base_pct) = 1 AS is_best
FROM figures AS train JOIN figures AS val USING (run_id, base_pct)
WHERE train.split = 'train' AND val.split = 'val'
"""

BLENDED_PREDICTIONS_SQL = f"""
SELECT run_id, row_id, split, base_pct, y, pred
FROM {_BLENDS} JOIN ({BLEND_WEIGHTS_SQL}) USING (run_id, base_pct) WHERE is_best
"""

RUN_METADATA_SQL = f"""
WITH figures AS MATERIALIZED {_SCORECARD}
SELECT run_id, model, 'dengue_total' AS target_col, {expand_template("@_mae, @_rmse, @_r2", ("train", "val", "test"))},
    test_directional_accuracy, test_bias, test_mase, r2_gap, original_r2_gap, abs(r2_gap) < 0.02 AS target_met
FROM figures SEMI JOIN ({FINAL_MODELS_SQL}) USING (run_id, model)
LEFT JOIN (SELECT run_id, r2_gap AS original_r2_gap FROM figures WHERE model = 'random_forest') USING (run_id)
"""
