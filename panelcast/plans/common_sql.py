"""SQL fragments shared by the DuckDB reference queries. They favour readability over performance."""

from collections.abc import Iterable


def expand_template(template: str, values: Iterable, separator: str = ",\n    ") -> str:
    """Render the template once per value, substituting the value for ``@``, and join the results."""
    return separator.join(template.replace("@", str(value)) for value in values)


PLACE_KEY = "coalesce(iso_a0, 'nan') || '_' || coalesce(adm_1_name, '') || '_' || coalesce(adm_2_name, '')"

REPORTS = f"""(
    SELECT * REPLACE (CASE WHEN isfinite(dengue_total) THEN dengue_total END AS dengue_total),
        CASE WHEN isfinite(dengue_total) THEN dengue_total END AS y, {PLACE_KEY} AS location_id
    FROM case_reports
)"""

SPLIT = """CASE WHEN ord < floor(n * 0.7::DOUBLE) THEN 'train'
    WHEN ord < floor(n * 0.7::DOUBLE) + floor(n * 0.15::DOUBLE) THEN 'val' ELSE 'test' END"""

TEMPERATURE_FLAGS = """coalesce(temperature BETWEEN 20 AND 30, false)::INT AS temp_optimal,
    coalesce(temperature < 20, false)::INT AS temp_too_cold, coalesce(temperature > 30, false)::INT AS temp_too_hot"""
WEATHER_FLAGS = (
    f"{TEMPERATURE_FLAGS}, coalesce(humidity > 70, false)::INT AS humidity_high"
)


def histogram_sql(query: str, key: str) -> str:
    """Return SQL for a histogram of column ``v`` in ``query``, with 50 equal-width bins per ``key``."""
    return f"""
WITH vals AS MATERIALIZED ({query}),
ranges AS (
    SELECT {key}, min(v) - if(min(v) = max(v), 0.5, 0) AS lo, max(v) + if(min(v) = max(v), 0.5, 0) AS hi
    FROM vals GROUP BY ALL
),
counts AS (
    SELECT {key}, least(floor(50 * (v - lo) / (hi - lo)), 49)::INT AS bin, count(*) AS n
    FROM vals JOIN ranges USING ({key}) GROUP BY ALL
)
SELECT {key}, bin, lo + (hi - lo) * bin / 50 AS lower_edge, lo + (hi - lo) * (bin + 1) / 50 AS upper_edge,
    coalesce(n, 0) AS n
FROM (SELECT *, unnest(range(50))::INT AS bin FROM ranges) LEFT JOIN counts USING ({key}, bin)
"""
