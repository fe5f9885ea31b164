"""Per-location state: running totals and the most recent reports, ordered by reporting period.

State is bounded in size, and merging two states does not depend on arrival order. Each micro-batch is therefore
partially aggregated before its shuffle, so a heavily skewed location does not overload a single task.
"""

from pyspark.sql import DataFrame

from panelcast.columns import LOCATION_ID, ROW_ID, START_DATE, TARGET
from panelcast.functions.numeric import or_zero
from panelcast.operators.frames import add_columns, aggregate, last_rows

SHORT_MEAN_WINDOW = 7
LONG_MEAN_WINDOW = 30

# ``recent`` is sorted newest first.
STATE_SCHEMA = {
    LOCATION_ID: "string",
    "n_reports": "bigint",
    "total_cases": "double",
    "recent": "array<struct<day:date,row_id:bigint,cases:double>>",
}


def update_states(reports_df: DataFrame, state_df: DataFrame) -> DataFrame:
    """Return the updated state of every location that has a dated report in this batch."""
    dated_df = reports_df.filter(f"{START_DATE} IS NOT NULL").select(
        LOCATION_ID, START_DATE, ROW_ID, TARGET
    )
    totals_df = aggregate(
        dated_df,
        (LOCATION_ID,),
        {"new_reports": "count(*)", "new_cases": or_zero(f"sum({TARGET})")},
    )
    entry = f"struct({START_DATE} AS day, {ROW_ID} AS row_id, {TARGET} AS cases)"
    recent_df = last_rows(
        dated_df, (LOCATION_ID,), (START_DATE, ROW_ID), LONG_MEAN_WINDOW
    )
    updates_df = totals_df.join(
        aggregate(recent_df, (LOCATION_ID,), {"new_recent": f"collect_list({entry})"}),
        LOCATION_ID,
    )
    return updates_df.join(state_df, LOCATION_ID, "left").selectExpr(
        LOCATION_ID,
        f"new_reports + {or_zero('n_reports')} AS n_reports",
        f"new_cases + {or_zero('total_cases')} AS total_cases",
        f"slice(sort_array(concat(new_recent, coalesce(recent, array())), false), 1, {LONG_MEAN_WINDOW}) AS recent",
    )


def summarize_states(state_df: DataFrame) -> DataFrame:
    """Derive each location's latest case count, rolling means and trend."""

    def rolling_mean_expr(window: int) -> str:
        values = f"array_compact(slice(recent.cases, 1, {window}))"
        return f"try_divide(aggregate({values}, 0D, (total, value) -> total + value), size({values}))"

    summary_df = state_df.selectExpr(
        LOCATION_ID,
        "n_reports",
        "total_cases",
        "recent[0].day AS last_date",
        "recent[0].cases AS last_cases",
        *(
            f"{rolling_mean_expr(window)} AS mean_last_{window}"
            for window in (SHORT_MEAN_WINDOW, LONG_MEAN_WINDOW)
        ),
    )
    return add_columns(
        summary_df,
        {"trend": f"mean_last_{SHORT_MEAN_WINDOW} - mean_last_{LONG_MEAN_WINDOW}"},
    )
