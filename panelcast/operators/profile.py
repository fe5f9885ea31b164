"""Summary statistics of reports and feature tables, used for the charts in an exploration report."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from panelcast.columns import COUNTRY, END_DATE, LOCATION_ID, REGION, START_DATE, TARGET
from panelcast.functions.literals import text, texts
from panelcast.functions.numeric import finite, is_infinite, or_zero
from panelcast.operators.frames import (
    add_columns,
    aggregate,
    melt,
    restore_column_names,
    numeric_columns,
    with_columns,
)
from panelcast.operators.lookup import LookupTable
from panelcast.operators.outliers import iqr_bounds
from panelcast.operators.quantiles import QUARTILES, Distributions, join_column_stats
from panelcast.operators.series import number_rows_globally
from panelcast.workspace import checkpoint_with_metrics

HISTOGRAM_BINS = 50

# 2**14 HyperLogLog registers give a standard error of 0.8% with 8 kB sketches.
_SKETCH_PRECISION = 14

_PERIOD_DAYS = f"datediff({END_DATE}, {START_DATE})"
_TOTAL_CASES = or_zero(f"sum({TARGET})")
_CASE_AGGREGATES = {
    "n_reports": "count(*)",
    "first_date": f"min({START_DATE})",
    "last_date": f"max({START_DATE})",
    "total_cases": _TOTAL_CASES,
    "mean_cases": f"avg({TARGET})",
    "max_cases": f"max({TARGET})",
}
_PLACE_AGGREGATES = {**_CASE_AGGREGATES, "counts": f"count({TARGET})"}
# Roll up the per-location aggregates to a group of locations.
_SLICE_AGGREGATES = {
    "n_reports": or_zero("sum(n_reports)"),
    "n_places": f"count(DISTINCT {LOCATION_ID})",
    "first_date": "min(first_date)",
    "last_date": "max(last_date)",
    "total_cases": or_zero("sum(total_cases)"),
    "mean_cases": "try_divide(sum(total_cases), sum(counts))",
    "max_cases": "max(max_cases)",
}


def case_summary(reports: DataFrame, area_col: str) -> DataFrame:
    """Return the report count, date range and case statistics per area, ranked by report count in ``position``."""
    return value_counts(reports, area_col, **_CASE_AGGREGATES)


def slice_summary(reports: DataFrame) -> DataFrame:
    """Return one row with the report and location counts, date range and case statistics."""
    return aggregate(
        aggregate(reports, (LOCATION_ID,), _PLACE_AGGREGATES), (), _SLICE_AGGREGATES
    )


def country_year_summaries(reports: DataFrame) -> DataFrame:
    """Compute the :func:`slice_summary` for every ``area`` (country or ``all``) and ``period`` (year or ``all``).

    Reports are pre-aggregated by location and year. The number of distinct years is small, so they are inlined in
    the query plan to generate rows for combinations with no reports.
    """
    keys = {
        "_country": f"'country:' || {COUNTRY}",
        "_year": f"string(year({START_DATE}))",
    }
    location_years = aggregate(
        add_columns(reports, keys), (*keys, LOCATION_ID), _PLACE_AGGREGATES
    )
    location_years, observed = checkpoint_with_metrics(
        location_years, years="array_join(collect_set(_year), ' ')"
    )
    by_area = add_columns(
        location_years, {"area": "explode(array_compact(array('all', _country)))"}
    )
    by_period = add_columns(
        by_area, {"period": "explode(array_compact(array('all', _year)))"}
    )
    area_names = (
        by_area.select("area")
        .union(location_years.sparkSession.sql("SELECT 'all'"))
        .distinct()
    )
    grid = add_columns(
        area_names,
        {"period": f"explode(array({texts(['all', *observed['years'].split()])}))"},
    )
    return aggregate(
        by_period.unionByName(grid, allowMissingColumns=True),
        ("area", "period"),
        _SLICE_AGGREGATES,
    )


def coverage(reports: DataFrame) -> DataFrame:
    """Return one row with the report count, date range, case statistics and exact distinct counts.

    Reports are pre-aggregated by location, so distinct locations, countries and regions are counted over fewer rows.
    """
    period_aggs = {"days": f"sum({_PERIOD_DAYS})", "periods": f"count({_PERIOD_DAYS})"}
    location_stats = aggregate(
        reports, (LOCATION_ID, COUNTRY, REGION), {**_PLACE_AGGREGATES, **period_aggs}
    )
    agg_exprs = {
        **{
            name: _SLICE_AGGREGATES[name]
            for name in ("n_reports", "first_date", "last_date", "n_places")
        },
        "n_countries": f"count(DISTINCT {COUNTRY})",
        "n_regions": f"count(DISTINCT {REGION})",
        **_SLICE_AGGREGATES,
        "mean_period_days": "try_divide(sum(days), sum(periods))",
    }
    return aggregate(location_stats, (), agg_exprs)


def approx_coverage(reports: DataFrame) -> DataFrame:
    """Estimate distinct location and country counts per region and start year, shuffling only sketches."""

    def approx_distinct(column: str) -> str:
        # Hash first: the sketch ignores empty strings, which count as values here.
        return f"hll_sketch_estimate(hll_sketch_agg(nvl2({column}, xxhash64({column}), NULL), {_SKETCH_PRECISION}))"

    with_year = add_columns(
        reports.dropna(subset=[REGION, START_DATE]), {"year": f"year({START_DATE})"}
    )
    agg_exprs = {
        "n_reports": "count(*)",
        "approx_places": approx_distinct(LOCATION_ID),
        "approx_countries": approx_distinct(COUNTRY),
    }
    return aggregate(with_year, (REGION, "year"), agg_exprs)


def rank(
    df: DataFrame,
    by: str,
    tie_breaker: str,
    top: int | None = None,
    rank_col: str = "position",
) -> DataFrame:
    """Rank rows from 1 by ``by`` descending, then ``tie_breaker``, optionally keeping only the first ``top`` rows."""
    if top is not None:
        top_rows = df.orderBy(desc(by), tie_breaker).limit(top)
        return add_columns(
            top_rows,
            {rank_col: f"row_number() OVER (ORDER BY {by} DESC, {tie_breaker})"},
        )
    ranked = number_rows_globally(
        add_columns(df, {"_negated": f"-{by}"}), ("_negated", tie_breaker), rank_col
    )
    return with_columns(ranked, {rank_col: f"int({rank_col})"}).drop("_negated")


def value_counts(
    df: DataFrame, column: str, top: int | None = None, **agg_exprs: str
) -> DataFrame:
    """Rank the non-null values of a column by frequency, with optional additional aggregates per value."""
    counts = aggregate(
        df.filter(f"{column} IS NOT NULL"),
        (column,),
        {"n_reports": "count(*)", **agg_exprs},
    )
    return rank(counts, "n_reports", column, top)


def period_lengths(reports: DataFrame, top: int = 10) -> DataFrame:
    """Return the most frequent period lengths (end date minus start date), with the mean over all reports."""
    days = reports.selectExpr(f"{_PERIOD_DAYS} AS period_days").dropna()
    counts = aggregate(days, ("period_days",), {"n_reports": "count(*)"})
    mean = counts.selectExpr(
        "sum(double(period_days) * n_reports) / sum(n_reports)"
    ).scalar()
    return rank(counts, "n_reports", "period_days", top).withColumn(
        "mean_period_days", mean
    )


def missing_values(df: DataFrame) -> DataFrame:
    """Return each column's data type and its missing (null or NaN) and non-missing counts, in a single scan."""
    value_exprs = {
        name: f"nanvl({name}, NULL)" if dtype in ("float", "double") else name
        for name, dtype in df.dtypes
    }
    counts = aggregate(
        df,
        (),
        {
            "_rows": "count(*)",
            **{name: f"count({expr})" for name, expr in value_exprs.items()},
        },
    )
    stack_args = (
        f"{text(name)}, {text(dtype)}, _rows - {name}, {name}"
        for name, dtype in df.dtypes
    )
    return counts.selectExpr(
        f"stack({len(value_exprs)}, {', '.join(stack_args)}) AS (column_name, data_type, n_missing, n_present)"
    )


def column_overview(df: DataFrame) -> DataFrame:
    """Return each column's data type, missing and infinite counts, and the min, mean and max of its finite values."""
    numeric_cols = numeric_columns(df)
    # NaN is a placeholder for non-null values in non-numeric columns.
    value_exprs = [
        name if name in numeric_cols else f"nvl2({name}, double('nan'), NULL)"
        for name in df.columns
    ]
    agg_exprs = {
        "n_rows": "count(*)",
        "n_missing": "count_if(value IS NULL)",
        "n_infinite": f"count_if({is_infinite('value')})",
        "min_value": f"min({finite('value')})",
        "mean": f"avg({finite('value')})",
        "max_value": f"max({finite('value')})",
    }
    overview = restore_column_names(
        aggregate(melt(df, value_exprs), ("slot",), agg_exprs),
        df.columns,
        "column_name",
    )
    dtype_entries = ", ".join(
        f"{text(name)}, {text(dtype)}" for name, dtype in df.dtypes
    )
    overview = overview.selectExpr(
        "column_name", f"map({dtype_entries})[column_name] AS data_type", *agg_exprs
    )
    return overview.fillna(0, subset=["n_rows", "n_missing", "n_infinite"])


def describe(distributions: Distributions) -> DataFrame:
    """Return each column's count, mean, sample stddev, min, max, exact quartiles and bias-corrected skewness."""
    stats = distributions.moments().join(distributions.percentiles(QUARTILES), "slot")
    return distributions.by_column(stats).selectExpr(
        "feature",
        f"{or_zero('n')} AS n",
        "mean",
        "sqrt(try_divide(m2 * n, n - 1)) AS std",
        "min_value",
        *QUARTILES,
        "max_value",
        f"if(n > 2, {or_zero('try_divide(m3 * sqrt(n * (n - 1D)), power(m2, 1.5D) * (n - 2))')}, NULL) AS skewness",
    )


def box_summary(distribution: Distributions) -> DataFrame:
    """Return one row of box plot statistics for a single column: quartiles, whiskers and outlier counts.

    Whiskers extend to the most extreme values within the IQR bounds.
    """
    agg_exprs = {
        "n": or_zero("sum(weight)"),
        **{name: f"max({name})" for name in QUARTILES},
        "whisker_low": "least(min(value) FILTER (WHERE value >= lower_bound), max(q1))",
        "whisker_high": "greatest(max(value) FILTER (WHERE value <= upper_bound), max(q3))",
        "n_below": or_zero("sum(weight) FILTER (WHERE value < lower_bound)"),
        "n_above": or_zero("sum(weight) FILTER (WHERE value > upper_bound)"),
    }
    return aggregate(
        join_column_stats(distribution.values, iqr_bounds(distribution)), (), agg_exprs
    )


def histogram(
    df: DataFrame, keys: Sequence[str], weight: str = "1", bins: int = HISTOGRAM_BINS
) -> DataFrame:
    """Count each group's non-null ``value`` in equal-width bins between its min and max, including empty bins.

    The last bin includes the maximum. A group with one distinct value uses a range of width 1 centred on it.
    """
    margin = "if(min(value) = max(value), 0.5D, 0D)"
    range_aggs = {"_low": f"min(value) - {margin}", "_high": f"max(value) + {margin}"}
    ranges = LookupTable.of(aggregate(df, keys, range_aggs), keys)
    bin_index = f"int(least(floor(try_divide({bins} * (value - _low), _high - _low)), {bins - 1}))"
    counts = aggregate(
        add_columns(ranges.attach_to(df), {"bin": bin_index}),
        (*keys, "bin"),
        {"n": f"sum({weight})"},
    )
    grid = add_columns(ranges.table, {"bin": f"explode(sequence(0, {bins - 1}))"})
    return grid.join(counts, [*keys, "bin"], "left").selectExpr(
        *keys,
        "bin",
        f"_low + (_high - _low) * bin / {bins} AS lower_edge",
        f"_low + (_high - _low) * (bin + 1) / {bins} AS upper_edge",
        f"{or_zero('n')} AS n",
    )


def case_histograms(cases: Distributions) -> DataFrame:
    """Compute histograms of the case counts, their log1p values and their absolute z-scores."""
    stack_args = "'cases', value, 'log_cases', log1p(value), 'abs_z', try_divide(abs(value - mean), sqrt(m2))"
    scaled = join_column_stats(cases.values, cases.moments()).selectExpr(
        "weight", f"stack(3, {stack_args}) AS (measure, value)"
    )
    return histogram(scaled.filter("value IS NOT NULL"), ("measure",), "weight")


def series_by_date(
    reports: DataFrame, keys: Sequence[str] = (), value_col: str = TARGET
) -> DataFrame:
    """Sum cases per start date as ``(ds, y)``. Dates without reports are not filled in."""
    with_date = add_columns(
        reports.filter(f"{START_DATE} IS NOT NULL"), {"ds": START_DATE}
    )
    return aggregate(with_date, (*keys, "ds"), {"y": or_zero(f"sum({value_col})")})


def cases_by_year_and_month(reports: DataFrame) -> DataFrame:
    """Return total and mean cases per start year and per month of year, rolled up from one aggregation by date."""
    daily_aggs = {"n": f"count({TARGET})", "total": _TOTAL_CASES}
    periods = aggregate(
        reports.filter(f"{START_DATE} IS NOT NULL"), (START_DATE,), daily_aggs
    ).selectExpr(
        *daily_aggs,
        f"stack(2, 'year', year({START_DATE}), 'month', month({START_DATE})) AS (grain, period)",
    )
    agg_exprs = {
        "n_values": "sum(n)",
        "total_cases": "sum(total)",
        "mean_cases": "try_divide(sum(total), sum(n))",
    }
    return aggregate(periods, ("grain", "period"), agg_exprs)


def top_areas_by_cases(reports: DataFrame, max_countries: int = 10) -> DataFrame:
    """Rank all regions and the top countries by total cases."""

    def rank_areas(level: str, column: str, top: int | None) -> DataFrame:
        area_cases = reports.selectExpr(
            f"'{level}' AS area_level", f"{column} AS area", TARGET
        ).dropna(subset="area")
        totals = aggregate(
            area_cases, ("area_level", "area"), {"total_cases": _TOTAL_CASES}
        )
        return rank(totals, "total_cases", "area", top)

    return rank_areas("region", REGION, None).unionByName(
        rank_areas("country", COUNTRY, max_countries)
    )
