"""Tests for the sorted CSV export, using synthetic data."""

import csv

import pytest

from panelcast.sources import feature_files


@pytest.mark.parametrize("size", [100_000, 300_000])
def test_sorted_export_partition_size_stays_bounded(
    spark, tmp_path, folder, monkeypatch, size
):
    monkeypatch.setattr(feature_files, "_MAX_SORTED_ROWS", 15_000, raising=False)
    df = spark.range(size).selectExpr(
        "-id AS row_id",
        "if(id % 9 = 0, NULL, 'AAA') AS iso_a0",
        "DATE'2020-01-06' AS calendar_start_date",
    )
    feature_files.write_feature_csv(df, folder, df.columns)
    partitions = [
        list(csv.reader(path.read_text().splitlines()[1:]))
        for path in sorted(tmp_path.rglob("part-*.csv"))
    ]
    assert max(map(len, partitions)) < 22_000
    expected = sorted(range(0, -size, -1), key=lambda row_id: (row_id % 9 == 0, row_id))
    assert [int(row[0]) for partition in partitions for row in partition] == expected
