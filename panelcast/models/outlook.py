"""Seven-day case forecast per country, using only point-in-time features as of the request time."""

from pyspark.sql import DataFrame

from panelcast.functions.numeric import or_zero
from panelcast.models.linear import Ridge
from panelcast.operators import point_in_time as pit
from panelcast.operators.frames import alias_exprs
from panelcast.operators.splits import split_chronologically
from panelcast.workspace import checkpoint

LABEL = "cases_next_7d"

_REWEIGHT_ITERATIONS = 2


def forecast_next_week(requests: DataFrame, reports: DataFrame) -> DataFrame:
    """Fit a linear model on the earliest 70% of the requests that have reports, then predict for all such requests.

    Counts span orders of magnitude, so the largest outbreaks would dominate a squared-error fit. The initial fit uses
    relative errors, and iteratively reweighted least squares then moves it towards the least absolute error.
    """
    requests_df = pit.prepare_requests(requests)
    query_results_df = pit.add_recent_means(
        pit.add_trailing_sums(pit.distinct_queries(requests_df), reports), reports
    )
    query_results_df = pit.add_has_reports(
        pit.add_forecast_label(query_results_df, reports), reports
    )
    examples_df = split_chronologically(
        pit.join_query_results(requests_df, query_results_df).filter("has_reports"),
        "CAST(predict_at AS DATE)",
        ("predict_at", "request_id"),
    )
    features = _feature_exprs()
    examples_df = checkpoint(
        examples_df.selectExpr(
            "request_id", "split", f"{LABEL} AS y", *alias_exprs(features)
        )
    )

    avg_weekly_cases = f"abs({pit.sum_name(90)}) * 7 / 90"
    (model,) = Ridge().fit_each(
        examples_df, [list(features)], weight=f"1 / (1 + {avg_weekly_cases} + abs(y))"
    )
    for _ in range(_REWEIGHT_ITERATIONS):
        (model,) = Ridge().fit_each(
            model.predict(examples_df),
            [list(features)],
            weight="1 / greatest(abs(y - pred), 1)",
        )
    return model.predict(examples_df).selectExpr(
        "request_id", "split", f"y AS {LABEL}", "greatest(pred, 0D) AS pred"
    )


def _feature_exprs() -> dict[str, str]:
    """Return expressions for the history features, the month-start flags and their interaction terms.

    Monthly reports all start on the 1st, so history needs different weights when the next or previous week includes it.
    """
    history_exprs = {
        name: or_zero(name)
        for name in (
            *map(pit.sum_name, pit.WINDOW_DAYS),
            *map(pit.mean_name, pit.RECENT_ROWS),
        )
    }
    week_ends = {
        "first_ahead": "predict_at + INTERVAL 7 DAYS",
        "first_behind": "predict_at",
    }
    features = dict(history_exprs)
    for flag, week_end in week_ends.items():
        features[flag] = f"double(day({week_end} - INTERVAL 1 MICROSECOND) <= 7)"
        features |= {
            f"{flag}_{name}": f"{features[flag]} * {expr}"
            for name, expr in history_exprs.items()
        }
    return features
