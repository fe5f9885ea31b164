from datetime import date
from math import inf, nan
from statistics import NormalDist

import pytest

from panelcast.functions import (
    calendar,
    literals,
    normal,
    numeric,
    parsing,
    places,
    weather,
)
from panelcast.operators import frames
from panelcast.operators.frames import alias_exprs
from tests.support import column, make_df, make_report, make_reports_df


def evaluate_expr(spark, sql_expr, **inputs):
    return [row[0] for row in make_df(spark, **inputs).selectExpr(sql_expr).collect()]


def test_literals_round_trip_through_sql_parser(spark):
    texts = [
        "",
        "plain text",
        "it's",
        "back\\slash",
        "${env:HOME}",
        "two\nlines",
        "\U0001f600",
        "`",
    ]
    numbers = [0.1, -2.5e-300, inf, -inf, None]
    row = (
        spark.range(1)
        .selectExpr(*map(literals.text, texts), *map(literals.double, numbers))
        .first()
    )
    assert list(row) == texts + numbers


def test_calendar_feature_edge_cases(spark):
    dates_df = make_df(spark, start=[date(2021, 1, 3), date(2020, 12, 31), None])
    features = calendar.period_features("start", "date_add(start, 6)", "16D")
    sunday, leap_year_end, null_date = dates_df.selectExpr(
        *alias_exprs(features)
    ).collect()
    assert (sunday["week"], sunday["day_of_week"], sunday["is_weekend"]) == (53, 6, 1)
    assert (
        leap_year_end["day_of_year"],
        leap_year_end["period_length"],
        leap_year_end["cases_per_day"],
    ) == (366, 7, 2)
    assert (
        null_date["is_weekend"],
        null_date["is_dry_season"],
        null_date["month_sin"],
    ) == (0, 1, None)


def test_location_key_keeps_separators_for_null_parts(spark):
    key_expr = places.build_location_key("country", "province", "string(NULL)")
    assert evaluate_expr(
        spark, key_expr, country=["BGD", None], province=[None, "A"]
    ) == ["BGD__", "nan_A_"]


def test_weather_flags_at_thresholds(spark):
    df = make_df(
        spark,
        temperature=[19.9, 20.0, 30.0, 30.1, None],
        humidity=[70.0, 70.1, None, 0.0, 99.0],
    )
    flags = [
        tuple(row)
        for row in df.selectExpr(*alias_exprs(weather.weather_flags())).collect()
    ]
    assert flags == [
        (0, 1, 0, 0),
        (1, 0, 0, 1),
        (1, 0, 0, 0),
        (0, 0, 1, 0),
        (0, 0, 0, 1),
    ]


def test_relative_change_from_zero_is_signed_infinity(spark):
    change_expr = numeric.relative_change("now", "before")
    changes = evaluate_expr(
        spark,
        change_expr,
        now=[3.0, -3.0, 0.0, 3.0, None],
        before=[0.0, 0.0, 0.0, None, 2.0],
    )
    assert changes == [inf, -inf, 0, 0, 0]


def test_normal_quantiles_in_all_three_ranges(spark):
    probabilities = [1e-15, 1e-6, 0.07, 0.08, 0.5, 0.7, 0.999, 1 - 1e-13]
    expected = [NormalDist().inv_cdf(probability) for probability in probabilities]
    assert evaluate_expr(
        spark, normal.normal_quantile("p"), p=probabilities
    ) == pytest.approx(expected, rel=1e-12)


def test_split_csv_line_handles_very_long_quoted_field(spark):
    field = '"' + 'ward ""x"", ' * 50_000 + '"'
    assert evaluate_expr(
        spark, parsing.split_csv_line("line"), line=[f"a,{field},"]
    ) == [["a", field, ""]]


def test_json_document_must_be_single_complete_value(spark):
    # The malformed response bodies are synthetic.
    bodies = [
        '{"a": 1} ',
        '{"a": 0, "a": 2}',
        '{"a": 1} x',
        '{"a": 1}]',
        '{"a": 1},2',
        "{'a': 1}",
        '{"a": "1"}',
        "",
    ]
    document_expr = parsing.extract_json_document(
        parsing.parse_json_envelope("body"), "body"
    )
    numbers = evaluate_expr(
        spark,
        parsing.parse_json_number(parsing.extract_json_field(document_expr, ".a")),
        body=bodies,
    )
    assert numbers == [1, 2, None, None, None, None, None, None]


def test_column_helpers(spark):
    df = make_df(
        spark, row_id=[1, 2, 3, 4], name=list("abcd"), value=[None, inf, nan, 2.0]
    )
    assert frames.select_existing_columns(
        df, ["value", "absent", "row_id"]
    ).columns == ["value", "row_id"]
    assert frames.numeric_columns(df, exclude=["row_id"]) == ["value"]
    assert column(frames.fill_zero(df, ["value"]), "value")[:2] == [0, inf]
    assert column(frames.replace_non_finite(df, ["value"]), "value") == [0, 0, 0, 2]


def test_reports_are_filtered_by_half_open_ranges_and_sorted_with_nulls_last(spark):
    january = date(2020, 1, 1)
    february = date(2020, 2, 1)
    rows = [
        make_report(1, None, 1),
        make_report(2, february, 1),
        make_report(3, january, 1, None),
        make_report(4, january, 1),
    ]
    reports_df = make_reports_df(spark, rows)
    assert column(
        frames.filter_reports(reports_df, "AAA", since=january, before=february),
        "row_id",
    ) == [4]
    assert column(frames.filter_reports(reports_df, month=2), "row_id") == [2]
    assert [row["row_id"] for row in frames.sort_reports(reports_df).collect()] == [
        4,
        2,
        1,
        3,
    ]
