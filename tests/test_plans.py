"""Tests for physical plan properties that determine whether a job scales."""

import re
from itertools import pairwise

import pytest

from panelcast.operators import upserts
from panelcast.operators.lookup import LookupTable
from panelcast.plans import evaluation, ingest, inputs, weather
from panelcast.session import METHOD_LIMIT_SETTING
from panelcast.sources.keyed_table import KeyedTable
from panelcast.sources.tables import read_reports
from tests.support import make_df, settings


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def count_nodes(plan, node_name):
    return len(re.findall(rf"^\(\d+\) {node_name}\b", plan, re.MULTILINE))


def test_curated_table_shuffles_once_and_prunes_columns(spark, awkward_dir, plan_of):
    plan = plan_of(inputs.curated_table_of(spark, awkward_dir))
    assert count_nodes(plan, "Exchange") == 1
    assert "full_name" not in plan


def test_preprocessed_data_plan_has_no_shuffle_or_join(spark, awkward_dir, plan_of):
    plan = plan_of(inputs.load_training_data(spark, awkward_dir).rows)
    assert "Exchange" not in plan
    assert "Join" not in plan


def test_feature_jobs_set_codegen_method_limit_unless_already_configured(
    spark, awkward_dir
):
    with settings(spark, {METHOD_LIMIT_SETTING: 7000}):
        inputs.curated_table_of(spark, awkward_dir)
        assert spark.conf.get(METHOD_LIMIT_SETTING) == "7000"
    inputs.curated_table_of(spark, awkward_dir)
    assert spark.conf.get(METHOD_LIMIT_SETTING) == "8000"


def test_prediction_log_filters_are_pushed_down(spark, awkward_dir, plan_of):
    assert "EqualTo(split,val)" in plan_of(
        evaluation.residual_summary(spark, awkward_dir)
    )
    assert "In(model" in plan_of(evaluation.select_final_model(spark, awkward_dir))


def test_both_incremental_load_bounds_are_pushed_down(spark, awkward_dir, plan_of):
    plan = plan_of(
        upserts.received_between(read_reports(spark, awkward_dir), *ingest.LOAD_CUTOFFS)
    )
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(received_at.*LessThan\(received_at", plan
    )


def test_keyed_table_filters_out_unaffected_locations_before_shuffle(
    spark, folder, plan_of
):
    table = KeyedTable(folder, {"key": "bigint", "place": "string"}, ("key",))
    for keys in ([1, 2], [2, 3]):
        table.upsert(make_df(spark, key=keys, place=[f"place {key}" for key in keys]))
    affected_locations = LookupTable.of(make_df(spark, place=["place 2"]), ("place",))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        plan_tree = plan_of(table.read(only=affected_locations.restrict)).partition(
            "\n\n"
        )[0]
    plan_nodes = re.findall(
        r"\bExchange|BroadcastHashJoin LeftSemi|Scan parquet", plan_tree
    )
    assert {
        parent for parent, node in pairwise(plan_nodes) if node == "Scan parquet"
    } == {"BroadcastHashJoin LeftSemi"}


def test_response_bodies_are_parsed_once(spark, awkward_dir, plan_of):
    assert (
        plan_of(weather.resolve_monthly_weather(spark, awkward_dir)).count("parseJson")
        == 1
    )
