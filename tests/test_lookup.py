import pytest

from panelcast.limits import MAX_BROADCAST_BYTES
from panelcast.operators.lookup import LookupTable
from tests.support import assert_same_rows, settings


@pytest.mark.parametrize("limit, fits", [(10**6, True), (1000, False)])
def test_lookup_join_preserves_all_rows_with_or_without_broadcast(spark, limit, fits):
    df = spark.range(3000).selectExpr(
        "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN NULL ELSE id % 200 END AS key"
    )
    lookup_df = spark.range(100).selectExpr(
        "nullif(id, 99) AS key", "string(id) AS name"
    )
    with settings(spark, {MAX_BROADCAST_BYTES.setting: limit}):
        lookup = LookupTable.of(lookup_df, ("key",))
    assert lookup.fits_broadcast is fits
    expected_df = df.selectExpr(
        "key",
        "CASE WHEN key IS NULL THEN '99' WHEN key < 99 THEN string(key) END AS name",
    )
    assert_same_rows(lookup.attach_to(df), expected_df)


def test_broadcast_size_estimate_includes_string_lengths(spark):
    lookup_df = spark.range(10).selectExpr("id AS key", "repeat('x', 10000) AS name")
    with settings(spark, {MAX_BROADCAST_BYTES.setting: 50_000}):
        assert not LookupTable.of(lookup_df, ("key",)).fits_broadcast
