"""Tests for per-group models with overlapping groups, using synthetic data."""

from panelcast.models import Ridge
from panelcast.plans import studies
from tests.support import assert_same_rows, make_weekly_reports, write_tables


def test_fit_groups_on_array_column_matches_exploded_rows(spark):
    groups_expr = "array(if(id % 5 = 0, NULL, 'ü\"' || id % 3), if(id % 4 = 0, NULL, ''), if(id % 7 = 0, '', NULL)) AS area"
    df = spark.range(400).selectExpr(
        "'train' AS split", "sin(id) AS a", "cos(id) AS b", "sqrt(id) AS y", groups_expr
    )
    exploded_df = df.selectExpr(
        "split", "a", "b", "y", "explode(array_distinct(area)) AS area"
    )
    models_df = Ridge().fit_groups(df, "area", ["a", "b"])
    assert models_df.count() == 4
    assert_same_rows(models_df, Ridge().fit_groups(exploded_df, "area", ["a", "b"]))


def test_preserves_area_names(spark, tmp_path):
    reports = make_weekly_reports(
        range(30), country="", region="a: b:"
    ) + make_weekly_reports(range(30), first_id=31, country=":", region=None)
    comparison_df = studies.compare_area_models(
        spark, write_tables(tmp_path, case_reports=reports)
    )
    area_counts = set(
        map(tuple, comparison_df.groupBy("area_level", "area").sum("n").collect())
    )
    assert area_counts == {
        ("country", "", 30),
        ("country", ":", 30),
        ("region", "a: b:", 30),
    }
