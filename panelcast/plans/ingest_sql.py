"""DuckDB reference queries for the ingest jobs."""

from panelcast.columns import CURATED_HISTORY_FEATURES
from panelcast.plans.common_sql import PLACE_KEY, REPORTS, expand_template
from panelcast.plans.features_sql import PLACE_HISTORY_SQL
from panelcast.sources.tables import SOURCE_COLUMNS

_CSV_FIELD_PATTERN = '("(?:[^"]|"")*"|[^",]*)'
_HEADER = [name.removeprefix("source_") for name in SOURCE_COLUMNS]

VALIDATED_LINES_SQL = rf"""
WITH files AS (
    SELECT file_id, received_at, regexp_split_to_array(regexp_replace(content, '^\x{{FEFF}}', ''), '\r?\n') AS lines
    FROM case_files
),
lines AS MATERIALIZED (
    SELECT *, CASE WHEN regexp_full_match(line, '{_CSV_FIELD_PATTERN}(,{_CSV_FIELD_PATTERN})*') THEN list_transform(
        regexp_extract_all(line || ',', '{_CSV_FIELD_PATTERN},', 1),
        lambda cell: CASE WHEN cell LIKE '"%' THEN replace(cell[2:-2], '""', '"') ELSE cell END
    ) END AS cells
    FROM (SELECT file_id, received_at, generate_subscripts(lines, 1)::INT AS line_no, unnest(lines) AS line FROM files)
),
headers AS (SELECT file_id, list_transform(cells, lambda cell: lower(cell)) AS header FROM lines WHERE line_no = 1),
texts AS (
    SELECT file_id, received_at, line_no, line, len(cells) = len(header) AS is_well_shaped,
        {expand_template("nullif(nullif(nullif(cells[list_position(header, '@')], ''), 'NA'), 'NaN') AS raw_@", _HEADER)}
    FROM lines JOIN headers USING (file_id) WHERE line_no > 1 AND line <> ''
),
typed AS (
    SELECT *, {expand_template("raw_@ AS @", [name for name, dtype in SOURCE_COLUMNS.items() if dtype == "string"])},
        try_cast(regexp_extract(raw_calendar_start_date, '^\d{{4}}-\d\d-\d\d$') AS DATE) AS calendar_start_date,
        try_cast(regexp_extract(raw_calendar_end_date, '^\d{{4}}-\d\d-\d\d$') AS DATE) AS calendar_end_date,
        try_cast(regexp_extract(raw_fao_gaul_code, '^[+-]?\d+$') AS BIGINT) AS fao_gaul_code,
        try_cast(regexp_extract(raw_year, '^[+-]?\d+$') AS INT) AS source_year,
        try_cast(regexp_extract(raw_dengue_total, '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$') AS DOUBLE) AS dengue_total
    FROM texts
)
SELECT file_id, received_at, line_no, line AS raw_line, {", ".join(SOURCE_COLUMNS)}, {PLACE_KEY} AS location_id,
    CASE WHEN is_well_shaped IS NOT TRUE THEN 'bad_shape'
        WHEN raw_calendar_start_date NOTNULL AND calendar_start_date ISNULL
            OR raw_calendar_end_date NOTNULL AND calendar_end_date ISNULL THEN 'bad_date'
        WHEN raw_fao_gaul_code NOTNULL AND fao_gaul_code ISNULL OR raw_year NOTNULL AND source_year ISNULL
            OR raw_dengue_total NOTNULL AND isfinite(dengue_total) IS NOT TRUE THEN 'bad_number'
    END AS reason
FROM typed
"""

ACCEPTED_LINES_SQL = f"SELECT * EXCLUDE (received_at, raw_line, reason) FROM ({VALIDATED_LINES_SQL}) WHERE reason ISNULL"

REJECTED_LINES_SQL = f"SELECT file_id, line_no, raw_line, reason FROM ({VALIDATED_LINES_SQL}) WHERE reason NOTNULL"

CURRENT_REPORTS_SQL = f"""
WITH versions AS (
    SELECT location_id, calendar_start_date, calendar_end_date, dengue_total, received_at,
        'report' AS origin, row_id AS origin_id, 0 AS line_no
    FROM {REPORTS}
    UNION ALL
    SELECT location_id, calendar_start_date, calendar_end_date, dengue_total, received_at, 'file', file_id, line_no
    FROM ({VALIDATED_LINES_SQL}) WHERE reason ISNULL
)
SELECT * EXCLUDE (line_no) FROM versions
WHERE calendar_start_date NOTNULL AND calendar_end_date NOTNULL
QUALIFY row_number() OVER (
    PARTITION BY location_id, calendar_start_date, calendar_end_date
    ORDER BY received_at DESC, origin, origin_id DESC, line_no DESC
) = 1
"""

REFRESHED_LOCATION_FEATURES_SQL = f"""
SELECT row_id, location_id, {", ".join(CURATED_HISTORY_FEATURES)},
    historical_monthly_avg, historical_monthly_max, location_avg_cases
FROM ({PLACE_HISTORY_SQL})
"""
