"""Tests for building sequence examples from time-ordered data split into range partitions."""

import re

from panelcast.operators.frames import alias_exprs
from panelcast.operators.sequences import sequence_examples
from tests.support import collect_by_key, settings


def test_history_spans_partitions_without_recomputing_features(
    spark, as_if_huge, capsys
):
    df = spark.range(600).selectExpr(
        "id AS row_id",
        "'train' AS split",
        "1D AS y",
        "date_from_unix_date(int(id DIV 90)) AS calendar_start_date",
    )
    examples_df = sequence_examples(
        df.selectExpr("*", "rint(row_id) AS feature"), ["feature"]
    )
    examples_df.explain()
    assert capsys.readouterr().out.count("rint(") == 1
    histories = {
        row_id: row["history"] for row_id, row in collect_by_key(examples_df).items()
    }
    assert histories == {
        row_id: [[prior_id] for prior_id in range(row_id - 7, row_id)]
        for row_id in range(7, 600)
    }
    assert examples_df.count() == 593


def test_partition_assignment_uses_whole_stage_codegen_with_many_features(
    spark, as_if_huge, capsys
):
    features = {f"x{i}": f"sin(id % {i + 2}) / (1 + abs(id - {i}))" for i in range(80)}
    df = spark.range(600).selectExpr(
        "id AS row_id",
        "string(id % 2) AS split",
        "1D AS y",
        "date_from_unix_date(int(id)) AS calendar_start_date",
        "*",
    )
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        sequence_examples(
            df.selectExpr("*", *alias_exprs(features)), list(features)
        ).explain("codegen")
    stages = re.findall(
        r"maxMethodCodeSize:(\d+).*?\*\((\d+)\)(.*?)Generated",
        capsys.readouterr().out,
        re.S,
    )
    join_method_sizes = [
        int(size)
        for size, stage_id, plan in stages
        if f"*({stage_id}) BroadcastHashJoin" in plan
    ]
    assert join_method_sizes and max(join_method_sizes) <= 8000
