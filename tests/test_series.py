"""Slicing long series spreads the work across tasks without changing window results."""

from datetime import date
from math import inf, nan
from statistics import stdev

import pytest

from panelcast.limits import MAX_UNSPLIT_ROWS
from panelcast.operators import history, series
from panelcast.operators.feature_tables import curated_history_features
from panelcast.operators.series import (
    RunningLast,
    RunningMax,
    RunningSum,
    FrameEnd,
    number_rows_globally,
    add_window_columns,
)
from panelcast.operators.slices import (
    SLICE,
    PartitionLayout,
    Ordering,
    slice_long_series,
)
from panelcast.sources.tables import read_reports
from tests.support import (
    assert_same_rows,
    collect_by_key,
    column,
    make_df,
    make_report,
    make_reports_df,
    settings,
    make_weekly_reports,
)

BY_KEY = Ordering(("key",), ("day", "id"))


def make_skewed_df(spark, size):
    """Build a DataFrame with long runs of null values, where a third of the rows share a null key and one day."""
    return spark.range(size).selectExpr(
        "id",
        "if(id % 3 = 0, NULL, id % 101) AS key",
        "if(id % 3 = 0, 0, hash(id) % 50) AS day",
        "int(id % 4) AS season",
        "if(id DIV 700 % 2 = 0, NULL, double(hash(id) % 1000)) AS value",
    )


def test_skewed_key_on_single_date_is_sliced_evenly(spark):
    df = make_skewed_df(spark, 600_000)
    layout = PartitionLayout.of(df, BY_KEY)
    slice_counts_df = (
        slice_long_series(df, BY_KEY, layout.slice_rows, min_rows=365)
        .filter("key IS NULL")
        .groupBy(SLICE)
        .count()
    )
    sizes = column(slice_counts_df, "count", order=SLICE)
    assert sum(sizes) == 200_000
    assert max(sizes) < 60_000
    assert min(sizes[:-1]) >= 365


def test_short_series_are_not_sliced(spark):
    assert PartitionLayout.of(make_skewed_df(spark, 30_000), BY_KEY).slice_rows is None


@pytest.mark.parametrize("size", [4_000_000, 16_000_000])
def test_task_size_stays_bounded_as_table_grows(spark, size):
    layout = PartitionLayout.of(
        spark.range(size).selectExpr("id", "if(id % 5 = 0, 0, id % 1001) AS key"),
        BY_KEY,
    )
    assert size / layout.partitions < 210_000
    assert layout.slice_rows <= 150_000


@pytest.mark.parametrize("reach", [1, 40])
def test_window_over_many_slices_matches_native_window(spark, monkeypatch, reach):
    monkeypatch.setattr(
        PartitionLayout,
        "of",
        lambda df, ordering: PartitionLayout(partitions=4, slice_rows=1),
    )
    df = make_skewed_df(spark, 30_000)
    running_aggs = {
        "total": RunningSum("value"),
        "size": RunningSum("1L", FrameEnd.WHOLE),
        "season_max": RunningMax("value", FrameEnd.BEFORE, ("season",)),
        "known": RunningLast("value", FrameEnd.BEFORE),
    }
    actual_df = add_window_columns(
        df,
        BY_KEY,
        [lambda window: {"back": f"lag(value, {reach}) OVER ({window})"}],
        reach,
        running_aggs,
    )

    order_by = "ORDER BY day, id"
    preceding_frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    expected_df = df.selectExpr(
        "*",
        f"sum(value) OVER (PARTITION BY key {order_by}) AS total",
        "count(*) OVER (PARTITION BY key) AS size",
        f"max(value) OVER (PARTITION BY key, season {order_by} {preceding_frame}) AS season_max",
        f"last(value, true) OVER (PARTITION BY key {order_by} {preceding_frame}) AS known",
        f"lag(value, {reach}) OVER (PARTITION BY key {order_by}) AS back",
    )
    assert_same_rows(actual_df, expected_df)


@pytest.mark.parametrize(
    "share", [0.005, 1.0], ids=["short lead-ins", "slices with too few sampled rows"]
)
def test_slice_overlap_is_exact_when_only_a_sample_is_sorted(spark, monkeypatch, share):
    sorted_row_counts = []
    original_last_rows = series.last_rows
    monkeypatch.setattr(series, "_LEAD_IN_SHARE", share, raising=False)
    monkeypatch.setattr(
        series,
        "last_rows",
        lambda df, *args: sorted_row_counts.append(df.count())
        or original_last_rows(df, *args),
    )
    df = spark.range(60_000).selectExpr("id", "int(NULL) AS key", "id DIV 25000 AS day")
    lookbacks = [lambda window: {"back": f"lag(id, 2) OVER ({window})"}]
    actual_df = add_window_columns(
        df,
        BY_KEY,
        lookbacks,
        reach=2,
        layout=PartitionLayout(partitions=4, slice_rows=4000),
    )
    assert_same_rows(actual_df, df.selectExpr("*", "if(id < 2, NULL, id - 2) AS back"))
    assert 0 < sum(sorted_row_counts) < 7000


def test_slicing_preserves_history_features(spark, awkward_dir):
    reports_df = read_reports(spark, awkward_dir)
    feature_groups = [
        *curated_history_features(),
        history.quarterly_features(),
        history.rolling((365,)),
    ]
    unsliced_df = history.add_history_features(
        reports_df, history.PLACE_PANEL, *feature_groups
    )
    with settings(spark, {MAX_UNSPLIT_ROWS.setting: 8}):
        sliced_df = history.add_history_features(
            reports_df.repartition(5), history.PLACE_PANEL, *feature_groups
        )
    assert_same_rows(sliced_df, unsliced_df)


def test_large_table_gets_consecutive_row_numbers(spark, as_if_huge):
    numbered_df = number_rows_globally(
        spark.range(2000).selectExpr("-id AS id"), ("id",), "number"
    )
    assert column(numbered_df, "number", order="id") == list(range(1, 2001))


def test_single_series_features_match_hand_computed_values(spark):
    feature_groups = (
        history.lag_features((1,)),
        history.rolling((3,)),
        history.change_features(),
        history.cumulative_features(),
    )
    rows_by_id = collect_by_key(
        history.add_history_features(
            make_reports_df(spark, make_weekly_reports([10, 0, 0, 5, 20, 10])),
            history.PLACE_PANEL,
            *feature_groups,
        )
    )
    expected = {
        "cases_lag_1d": [0, 10, 0, 0, 5, 20],
        "cases_rolling_mean_3d": [None, 10, 5, 10 / 3, 5 / 3, 25 / 3],
        "cases_rolling_sum_3d": [None, 10, 10, 10, 5, 25],
        "cases_rolling_max_3d": [None, 10, 10, 10, 5, 20],
        "cases_rolling_std_3d": [0, 0, 7.071068, 5.773503, 2.886751, 10.408330],
        "cases_wow_change": [0, -1, 0, inf, 3, -0.5],
        "cases_wow_abs_change": [0, -10, 0, 5, 15, -10],
        "cases_acceleration": [0, 0, -10, 5, 20, 5],
        "location_total_cases": [10, 10, 10, 15, 35, 45],
        "location_avg_cases": [10, 5, 10 / 3, 3.75, 7, 7.5],
    }
    for name, values in expected.items():
        assert [rows_by_id[row_id][name] for row_id in range(1, 7)] == pytest.approx(
            values
        ), name


def test_missing_values_keep_position_and_null_dates_sort_last(spark):
    reports_df = make_reports_df(
        spark, [make_report(0, None, 1.0), *make_weekly_reports([4, nan, None, 6])]
    )
    features_df = history.add_history_features(
        reports_df,
        history.PLACE_PANEL,
        history.lag_features((1,)),
        history.change_features(),
        history.cumulative_features(),
    )
    assert column(features_df, "cases_lag_1d") == [6, 0, 4, 0, 0]
    assert column(features_df, "cases_wow_change") == pytest.approx(
        [1 / 6 - 1, 0, 0, 0, 0.5]
    )
    assert column(features_df, "location_total_cases") == [11, 4, None, None, 10]


def test_rolling_std_is_accurate_after_extreme_value_leaves_frame(spark):
    counts = [1e18, *(1e6 + step % 5 / 8 for step in range(70))]
    features_df = history.add_history_features(
        make_reports_df(spark, make_weekly_reports(counts)),
        history.PLACE_PANEL,
        history.rolling((60,)),
    )
    assert column(features_df, "cases_rolling_std_60d")[-1] == pytest.approx(
        stdev(counts[-61:-1]), rel=1e-8
    )


def test_history_features_support_custom_panel_spec(spark):
    dates = [date(2024, 1, 2), date(2024, 1, 1), date(2024, 1, 1)]
    sales_df = make_df(
        spark, shop=["a", "a", "b"], sold_on=dates, receipt=[1, 2, 3], items=[5, 7, 9]
    )
    panel = history.PanelSpec(
        keys=("shop",), date="sold_on", tie_breaker="receipt", value="items"
    )
    lagged_df = history.add_history_features(
        sales_df, panel, history.lag_features((1,), fill=False)
    )
    assert column(lagged_df, "cases_lag_1d", order="receipt") == [7, None, None]
