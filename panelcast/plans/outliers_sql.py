"""DuckDB reference queries for the outlier jobs."""

from panelcast.columns import SCREENED_COLUMNS
from panelcast.plans.common_sql import REPORTS, expand_template
from panelcast.plans.features_sql import (
    CALENDAR_FEATURES_SQL,
    CURATED_FEATURES_SQL,
    PLACE_LAGS_SQL,
)
from panelcast.plans.outliers import LONG_TAILED

_SCREENED_CTE = f"""
WITH screened AS MATERIALIZED (
    SELECT row_id, dengue_total, {expand_template("coalesce(@, 0)::DOUBLE AS @", SCREENED_COLUMNS[1:])}
    FROM {REPORTS} JOIN ({CALENDAR_FEATURES_SQL}) USING (row_id) JOIN ({PLACE_LAGS_SQL}) USING (row_id)
)"""

_OUTLIER_PCT = "coalesce(100 * n_outliers / nullif(count(*), 0), 0) AS outlier_pct"

_IQR_TEMPLATE = f"""
SELECT '@' AS feature, min(a) AS q1, min(c) AS q3, min(low) AS lower_bound, min(high) AS upper_bound,
    count(*) FILTER (v < low OR v > high) AS n_outliers, {_OUTLIER_PCT}
FROM (
    SELECT @ AS v, quantile_cont(@, 0.25) OVER () AS a, quantile_cont(@, 0.75) OVER () AS c,
        a - 1.5 * (c - a) AS low, c + 1.5 * (c - a) AS high
    FROM screened
)
"""

IQR_OUTLIERS_SQL = _SCREENED_CTE + expand_template(
    _IQR_TEMPLATE, SCREENED_COLUMNS, "UNION ALL"
)

_ZSCORE_TEMPLATE = f"""
SELECT '@' AS feature, min(centre) AS mean, min(spread) AS std,
    count(*) FILTER (spread > 0 AND abs(v - centre) > 3 * spread) AS n_outliers, {_OUTLIER_PCT}
FROM (SELECT @ AS v, avg(@) OVER () AS centre, stddev_pop(@) OVER () AS spread FROM screened)
"""

ZSCORE_OUTLIERS_SQL = _SCREENED_CTE + expand_template(
    _ZSCORE_TEMPLATE, SCREENED_COLUMNS, "UNION ALL"
)

_CLIP_TEMPLATE = """CASE WHEN @ NOTNULL
    THEN least(greatest(@, quantile_cont(@, 0.01) OVER ()), quantile_cont(@, 0.99) OVER ()) END AS @"""

WINSORIZED_SQL = f"""
{_SCREENED_CTE}
SELECT * REPLACE ({expand_template(_CLIP_TEMPLATE, ["dengue_total"])}) FROM (SELECT row_id, {expand_template(_CLIP_TEMPLATE, SCREENED_COLUMNS)} FROM screened)
"""

LOG_FEATURES_SQL = f"""
SELECT row_id, {expand_template("ln(CASE WHEN @ > -1 THEN 1 + @ END) AS @_log", LONG_TAILED)} FROM ({CURATED_FEATURES_SQL})
"""
