"""Country- and region-level aggregates for enriching reports."""

from pyspark.sql import DataFrame

from panelcast.columns import START_DATE, TARGET
from panelcast.functions.numeric import or_zero
from panelcast.operators.frames import aggregate
from panelcast.operators.lookup import LookupTable


def area_context(reports: DataFrame, area: str, prefix: str) -> LookupTable:
    """Build a lookup by area and start date of ``<prefix>_total_cases`` and the all-time ``<prefix>_avg_cases``.

    Reports are pre-aggregated before the shuffle, so each window partition has one row per date regardless of area size.
    Reports with a null date count towards the average but get a null total; reports with a null area are excluded.
    """
    by_date_df = aggregate(
        reports.filter(f"{area} IS NOT NULL"),
        (area, START_DATE),
        {"total": f"sum({TARGET})", "counted": f"count({TARGET})"},
    )
    area_window = f"OVER (PARTITION BY {area})"
    context_df = by_date_df.selectExpr(
        area,
        START_DATE,
        f"nvl2({START_DATE}, {or_zero('total')}, NULL) AS {prefix}_total_cases",
        f"try_divide(sum(total) {area_window}, sum(counted) {area_window}) AS {prefix}_avg_cases",
    )
    return LookupTable.of(context_df, (area, START_DATE))
