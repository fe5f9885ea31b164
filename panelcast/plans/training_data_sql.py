"""DuckDB reference queries for the training-data jobs."""

from panelcast.columns import MODEL_FEATURES, SCREENED_COLUMNS
from panelcast.plans.common_sql import REPORTS, SPLIT, expand_template
from panelcast.plans.features_sql import CURATED_FEATURES_SQL
from panelcast.plans.outliers_sql import WINSORIZED_SQL

_TRAINABLE = (
    f"(SELECT * FROM {REPORTS} WHERE y NOTNULL AND calendar_start_date NOTNULL)"
)

_LABEL_CODE_JOIN_TEMPLATE = f"""LEFT JOIN (
    SELECT label, row_number() OVER (ORDER BY label) - 1 AS code
    FROM (SELECT DISTINCT coalesce(@, 'nan') AS label FROM {_TRAINABLE})
) AS @_codes ON @_codes.label = coalesce(@, 'nan')
"""

LABEL_CODES_SQL = f"""
SELECT row_id, {expand_template("coalesce(@_codes.code, 0)::INT AS @_encoded", ("iso_a0", "region"))}
FROM case_reports {expand_template(_LABEL_CODE_JOIN_TEMPLATE, ("iso_a0", "region"), "")}
"""

CHRONOLOGICAL_SPLIT_SQL = f"""
SELECT row_id, calendar_start_date, ord, {SPLIT} AS split FROM (
    SELECT *, row_number() OVER (ORDER BY calendar_start_date, row_id) - 1 AS ord, count(*) OVER () AS n
    FROM {_TRAINABLE}
)
"""

EXPANDING_FOLDS_SQL = f"""
WITH train AS (SELECT *, count(*) OVER () AS m, m // 4 AS s FROM ({CHRONOLOGICAL_SPLIT_SQL}) WHERE split = 'train')
SELECT fold, row_id, ord, CASE WHEN ord < m - (3 - fold) * s THEN 'train' ELSE 'test' END AS role
FROM (SELECT *, unnest([0, 1, 2]) AS fold FROM train) WHERE s > 0 AND ord < m - (2 - fold) * s
"""

# One row per trainable report and feature: `raw` is the winsorized or encoded value; `v` replaces infinity with 0.
_CELLS_CTE = f"""cells AS MATERIALIZED (
    SELECT *, CASE WHEN isinf(raw) THEN 0 ELSE raw END AS v FROM (
        SELECT row_id, split, ord, calendar_start_date, dengue_total AS y,
            unnest([{expand_template("'@'", MODEL_FEATURES)}]) AS feature, unnest([{expand_template("@::DOUBLE", MODEL_FEATURES)}]) AS raw
        FROM ({CHRONOLOGICAL_SPLIT_SQL})
        JOIN (SELECT * EXCLUDE (calendar_start_date, {", ".join(SCREENED_COLUMNS)}) FROM ({CURATED_FEATURES_SQL}))
            USING (row_id)
        JOIN ({WINSORIZED_SQL}) USING (row_id)
        JOIN ({LABEL_CODES_SQL}) USING (row_id)
    )
)"""

_CAPS_CTE = """caps AS (
    SELECT feature, quantile_cont(v, 0.001) FILTER (split = 'train') AS lower_cap,
        quantile_cont(v, 0.999) FILTER (split = 'train') AS upper_cap,
        max(abs(v)) AS max_abs, max(max_abs) OVER () > 1e10 AS caps_apply
    FROM cells GROUP BY feature
)"""

SPLIT_AUDIT_SQL = f"""
WITH {_CELLS_CTE}
SELECT split, count(DISTINCT row_id) AS n_rows, 100 * n_rows / sum(n_rows) OVER () AS share_pct,
    min(calendar_start_date) AS first_date, max(calendar_start_date) AS last_date,
    count(*) FILTER (isinf(raw)) AS n_infinite, max(abs(v)) AS max_abs
FROM cells GROUP BY split
"""

EXTREME_VALUE_CAPS_SQL = f"""
WITH {_CELLS_CTE}, {_CAPS_CTE}
SELECT feature, lower_cap, upper_cap, max_abs,
    count(*) FILTER (v < lower_cap - 1e-6 OR v > upper_cap + 1e-6) AS n_beyond, caps_apply IS TRUE AS caps_apply
FROM (SELECT unnest({list(MODEL_FEATURES)}) AS feature)
LEFT JOIN cells USING (feature) LEFT JOIN caps USING (feature) GROUP BY ALL
"""

TRAINING_DATA_SQL = f"""
WITH {_CELLS_CTE}, {_CAPS_CTE},
capped AS MATERIALIZED (
    SELECT cells.* REPLACE (CASE WHEN caps_apply THEN least(greatest(v, lower_cap), upper_cap) ELSE v END AS v)
    FROM cells JOIN caps USING (feature)
),
scales AS (
    SELECT feature, if(min(v) < max(v), avg(v), min(v)) AS centre,
        CASE WHEN min(v) < max(v) THEN stddev_pop(v) END AS scale
    FROM capped WHERE split = 'train' GROUP BY feature
),
scaled AS (SELECT *, (v - coalesce(centre, 0)) / coalesce(scale, 1) AS z FROM capped LEFT JOIN scales USING (feature))
SELECT row_id, split, ord, y, {expand_template("max(CASE WHEN feature = '@' THEN z END) AS @", MODEL_FEATURES)}
FROM scaled GROUP BY ALL
"""


def _build_sequence_examples_sql(partition_keys: str) -> str:
    return f"""
SELECT row_id, {partition_keys}, y, list(row_id) OVER earlier AS history_ids,
    list([{", ".join(MODEL_FEATURES)}]) OVER earlier AS history
FROM ({TRAINING_DATA_SQL}) JOIN (SELECT row_id, location_id FROM {REPORTS}) USING (row_id)
WINDOW earlier AS (PARTITION BY {partition_keys} ORDER BY ord ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
QUALIFY len(history_ids) = 7
"""


SEQUENCE_EXAMPLES_SQL = _build_sequence_examples_sql("split")

LOCATION_SEQUENCE_EXAMPLES_SQL = _build_sequence_examples_sql("location_id, split")
