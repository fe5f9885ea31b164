"""Tests comparing salted joins with unsalted joins."""

import pytest
from pyspark.sql.functions import spark_partition_id

from panelcast.llm.salting import salted_join
from tests.llm.corpus import to_sorted_tuples
from tests.support import settings

N_ROWS = 12_000


@pytest.fixture
def rows(spark):
    """Return a skewed DataFrame where half the rows have join key 0 and some have a null key."""
    return spark.range(N_ROWS).selectExpr(
        "id", "if(id % 2 = 0, 0, nullif(id % 1000, 1)) AS key"
    )


@pytest.fixture
def table(spark):
    return spark.range(900).selectExpr("id AS key", "-id AS value")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(rows, table, how):
    salted_df = salted_join(rows, table, "key", "id", how)
    unsalted_df = rows.join(table, "key", how)
    assert salted_df.columns == unsalted_df.columns
    assert to_sorted_tuples(salted_df) == to_sorted_tuples(unsalted_df)


def test_spreads_hot_key_across_partitions_without_aqe(spark, rows, table):
    shuffle_join_conf = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": -1,
    }
    with settings(spark, {**shuffle_join_conf, "spark.sql.shuffle.partitions": 8}):
        partition_sizes = (
            salted_join(rows, table, "key", "id")
            .groupBy(spark_partition_id())
            .count()
            .collect()
        )
    assert max(size for _, size in partition_sizes) < N_ROWS / 5


def test_handles_empty_input_on_either_side(rows, table):
    assert salted_join(rows.limit(0), table, "key", "id").count() == 0
    assert salted_join(rows, table.limit(0), "key", "id", "left").count() == N_ROWS
